"""Name patterns, Russian collation and paging, on made-up users and product names and on the stored catalogue."""

import pytest

from roastline.plans import catalogue, people


def stored(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_users_are_found_by_initials(spark, tmp_path):
    users = [(1, "Лосев", "Марк", "Миронович"), (2, "лосев", "Марк", "Миронович"), (3, "Лосев", "Марк", None), (4, "Лосев", None, "Миронович"),
             (5, "Ли", "Мария Анна", "Марковна"), (6, "Белов", "Марк", "Миронович"), (7, "%ев", "Марк", "Миронович"), (8, None, None, None)]
    folder = stored(spark, tmp_path, "shop_users", users, "id long, last_name string, first_name string, middle_name string")
    assert sorted(r.id for r in people.find_users_by_initials(spark, folder).collect()) == [1, 5]
    # A wildcard in an initial stands for itself.
    assert [r.id for r in people.find_users_by_initials(spark, folder, last="%").collect()] == [7]


def test_product_names_follow_russian_collation(spark, tmp_path):
    names = ["ель", "Ёлка", "елка", "жук", "ёж", "Арбуз", "абрикос", None, "ЕЛКА", "яблоко"]
    folder = stored(spark, tmp_path, "shop_products", list(enumerate(names)), "id long, product string")
    got = sorted(catalogue.products_sorted_collated(spark, folder).collect(), key=lambda r: r.position)
    want = sorted(enumerate(names), key=lambda r: (r[1] is not None, (r[1] or "").lower().replace("ё", "е"), r[0]))
    assert [(r.id, r.product) for r in got] == want and [r.position for r in got] == list(range(1, 11))


@pytest.mark.parametrize("field,direction", [("price_per_unit", "DESC"), ("product", "ASC")])
def test_pages_add_up_to_the_whole_order(spark, small_dir, field, direction):
    def page(limit, offset):
        rows = catalogue.page_products(spark, small_dir, sort_field=field, direction=direction, limit=limit, offset=offset).collect()
        return sorted(rows, key=lambda r: r.position)
    whole = page(1_000_000, 0)
    assert len(whole) > 10 and page(5, 0) + page(6, 5) + page(1_000_000, 11) == whole
    values = [r[field] for r in whole if r[field] is not None]
    assert values == sorted(values, reverse=direction == "DESC")
