"""Standard locations, address history, complaint words and order timelines on small made-up tables."""

import datetime as dt

from martlake.functions.text import plain_place
from martlake.operators.comments import complaint_words
from martlake.operators.events import order_timeline
from martlake.operators.places import customer_address_history, standard_locations


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2018, month, day, 12)


def test_plain_place_names():
    names = [" SÃO JOSÉ ", "sao\r\n jose / sp", "São José", "/x", " \t", None, "İl'ı"]
    assert [plain_place(n) for n in names] == ["sao jose"] * 3 + [None] * 3 + ["il'ı"]


def test_a_zip_prefix_takes_its_most_frequent_city(spark):
    customers = spark.createDataFrame(
        [("c1", "p", "01", "elsewhere", "SP"), ("c2", "p", "02", " ÉVORA/x", "SP"), ("c3", "p", "03", None, None), ("c4", "p", None, "Ab", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    sellers = spark.createDataFrame([("s1", "01", "x", "SP")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    cities = [("01", "Zê"), ("01", "ZE "), ("01", "b"), ("01", "B"), ("01", None), ("01", None), ("01", None), ("02", " / "), ("02", None)]
    points = spark.createDataFrame(cities, "geolocation_zip_code_prefix string, geolocation_city string")
    found = {r.entity_id: (r.entity, r.city) for r in standard_locations(customers, sellers, points).collect()}
    assert found == {"c1": ("customer", "b"), "c2": ("customer", "evora"), "c3": ("customer", None), "c4": ("customer", "ab"), "s1": ("seller", "b")}


def test_a_return_to_an_old_address_opens_a_new_period(spark):
    customers = spark.createDataFrame([("a", "1", "x", "SP"), ("b", "2", "y", "RJ"), ("c", "1", "X!", "SP"), ("d", "2", "y", "RJ")],
                                      "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    orders = [("p", "a", at(1, 1)), ("p", "a", at(1, 1)), ("p", "c", at(1, 5)), ("p", "b", at(1, 9)), ("p", "b", at(2, 1)), ("p", "c", at(3, 1)), ("p", "d", at(3, 1)), ("q", "d", at(5, 5))]
    out = customer_address_history(spark.createDataFrame(orders, "customer_unique_id string, customer_id string, order_purchase_timestamp timestamp_ntz"), customers)
    assert sorted(map(tuple, out.collect())) == [
        ("p", 1, "1", "x", "SP", at(1, 1), at(1, 9)), ("p", 2, "2", "y", "RJ", at(1, 9), at(3, 1)), ("p", 3, "1", "X!", "SP", at(3, 1), at(3, 1)),
        ("p", 4, "2", "y", "RJ", at(3, 1), None), ("q", 1, "2", "y", "RJ", at(5, 5), None)]


def test_words_count_once_for_each_comment_and_category(spark):
    comments = [("r1", "o1", 1, "Não veio, NÃO\nveio!"), ("r1", "o1", 1, "Não veio, NÃO\nveio!"), ("r2", "o1", 5, "veio x2y"), ("r3", "o2", 2, "ruim"), ("r4", "o3", 1, None), ("r5", "o4", 1, "lost")]
    reviews = spark.createDataFrame([(*c, at(1, 1), at(1, 2)) for c in comments],
                                    "review_id string, order_id string, review_score int, review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", "p1"), ("o1", "p2"), ("o1", "p3"), ("o2", "p3"), ("o4", "unknown")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p3", "books")], "product_id string, product_category_name string")
    assert sorted(map(tuple, complaint_words(reviews, items, products).collect())) == [
        ("books", "não", 1, 0.5, 0.0), ("books", "ruim", 1, 0.5, 0.0), ("books", "veio", 1, 0.5, 1.0), ("toys", "não", 1, 1.0, 0.0), ("toys", "veio", 1, 1.0, 1.0)]


def test_events_complete_the_export(spark):
    orders = spark.createDataFrame([("o1", at(1, 2), at(1, 5), None), ("o1", at(1, 1), None, None), ("o2", at(2, 1), None, None), (None, at(1, 1), None, None)],
                                   "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    log = spark.createDataFrame([("o1", "order_shipped", at(1, 3)), ("o1", "order_delivered", at(1, 9)), ("o1", "order_delivered", at(1, 8)), ("o3", "order_canceled", at(3, 1)), (None, "order_placed", at(1, 1))],
                                "order_id string, event_type string, event_timestamp timestamp_ntz")
    assert sorted(map(tuple, order_timeline(orders, log).collect())) == [
        ("o1", at(1, 1), at(1, 5), at(1, 8), True, 3), ("o2", at(2, 1), None, None, True, 0), ("o3", None, None, None, False, 1)]
