"""Model tests on small and edge-case inputs. All review texts and product names are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.support.results import collect_sorted_rows
from tests.support.sources import (
    DAY_1,
    DAY_3,
    append_sources,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_review,
    write_sources,
)
from tillhouse.catalog import QUERY_GROUPS
from tillhouse.models import learners
from tillhouse.models.demand import forecast_units
from tillhouse.models.propensity import refund_risk_model, repeat_purchase_model
from tillhouse.models.recommendations import PRIOR_PURCHASES, recommend
from tillhouse.models.segments import customer_segments
from tillhouse.models.texts import product_category_model, review_rating_model
from tillhouse.models.topics import complaint_topics
from tillhouse.parallel import parallel_map
from tillhouse.storage.frames import create_small_df


def test_models_handle_empty_tables(spark, tmp_path):
    source = write_sources(tmp_path)
    models = QUERY_GROUPS["Models"]
    assert parallel_map(spark, lambda model: model(spark, source).count(), models) == [
        0
    ] * len(models)


def test_repeat_purchase_probability_ignores_orders_after_cutoff(spark, tmp_path):
    rng = random.Random(1)
    start_date = date(2025, 1, 1)
    past_orders = [
        make_order(
            f"S{n}",
            start_date + timedelta(days=rng.randrange(270)),
            customer_id=f"C{n % 40}",
        )
        for n in range(100)
    ]
    source = write_sources(tmp_path, a_orders=past_orders)
    before = dict(
        collect_sorted_rows(
            repeat_purchase_model(spark, source), "customer_key", "probability"
        )
    )
    post_cutoff_orders = [
        make_order(f"T{n}", date(2025, 10, 1), customer_id=f"C{n}")
        for n in range(30, 50)
    ]
    append_sources(source, a_orders=post_cutoff_orders)
    after = collect_sorted_rows(repeat_purchase_model(spark, source))
    assert {row[0]: row[3] for row in after} == pytest.approx(before, abs=1e-4)
    assert sum(row[2] for row in after) == 10


def test_refund_risk_avoids_label_leakage_and_handles_unseen_payment_methods(
    spark, tmp_path
):
    train_orders = [
        make_order(
            f"{method}{n}",
            payment_method=method,
            order_status="REFUNDED" if n < refund_count else "",
        )
        for method, refund_count in (("Invoice", 20), ("Card", 2))
        for n in range(40)
    ]
    test_orders = [
        make_order("1", DAY_3, payment_method="Card"),
        make_order(
            "2", DAY_3, payment_method="Card", order_status="Refunded", ship_date=DAY_3
        ),
        make_order("3", DAY_3, payment_method="Shells", total_amount=-5),
        make_order("4", DAY_3, payment_method="Invoice"),
    ]
    source = write_sources(tmp_path, a_orders=train_orders + test_orders)
    not_refunded, refunded, unseen, high_risk = (
        row[2] for row in collect_sorted_rows(refund_risk_model(spark, source))
    )
    assert 0 < not_refunded == refunded < unseen < high_risk < 1


def test_predicted_rating_depends_only_on_full_review_text(spark, tmp_path):
    train_reviews = [
        make_review(f"{rating}-{n}", DAY_1, rating=rating, review_text=text)
        for rating, text in (("1", "box was awful"), ("5", "box was superb"))
        for n in range(5)
    ]
    test_reviews = [
        make_review("a", DAY_3, rating="5", review_text="awful"),
        make_review("b", DAY_3, rating="1", review_text="AWFUL"),
        make_review("c", DAY_3, review_text="box " * 3000 + "superb"),
        make_review("d", DAY_3, review_text="?!"),
        make_review("blank", DAY_3, review_text="  "),
        make_review("undated", DAY_3, review_date=None),
    ]
    source = write_sources(tmp_path, product_reviews=train_reviews + test_reviews)
    negative, uppercase, positive, neutral = (
        row[2] for row in collect_sorted_rows(review_rating_model(spark, source))
    )
    assert 1 <= negative == uppercase < 2 < neutral < 4 < positive <= 5


@pytest.mark.parametrize(("known", "suggested"), [("Home", "Home"), ("", None)])
def test_category_model_suggests_only_known_categories(
    spark, tmp_path, known, suggested
):
    products = [
        make_product("P1", category=known),
        make_product("P2", category="Toys", created_date=DAY_1),
    ]
    rows = collect_sorted_rows(
        product_category_model(spark, write_sources(tmp_path, a_products=products))
    )
    assert rows[-1] == ("P2-store-a", "Toys", suggested)


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    cutoff = date(2025, 10, 1)
    days = [cutoff + timedelta(days=n) for n in range(-140, 7)]
    rows = [("a", "Lamps", day, 30 if day.weekday() == 5 else 10) for day in days]
    rows += [("a", "New", cutoff, 1000)]
    series_key_schema = {"datasource": "string", "sub_category": "string"}
    schema = {**series_key_schema, "order_date": "date", "units": "int"}
    forecast = collect_sorted_rows(
        forecast_units(create_small_df(spark, schema, rows), cutoff, weeks=1)
    )
    assert [row[:4] for row in forecast] == rows[140:147]
    assert [row[4] for row in forecast] == pytest.approx(
        [row[3] for row in forecast], rel=0.05
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng, top_k = random.Random(1), 3
    item_categories = {f"P{n:02d}": "abc"[n % 3] for n in range(30)}
    customer_items = {
        f"C{n}": set(rng.sample(sorted(item_categories), n))
        for n in (1, 2, 3, 5, 8, 13, 28, 30)
    }
    item_counts = Counter(item for items in customer_items.values() for item in items)
    category_counts = Counter(item_categories[item] for item in item_counts.elements())

    def score(customer, item):
        affinity = sum(
            item_categories[other] == item_categories[item]
            for other in customer_items[customer]
        )
        prior = Fraction(PRIOR_PURCHASES, item_counts.total())
        return item_counts[item] * (
            prior + Fraction(affinity, category_counts[item_categories[item]])
        )

    purchases_df = create_small_df(
        spark,
        {"customer_key": "string", "product_key": "string"},
        [
            (customer, item)
            for customer, items in customer_items.items()
            for item in items
        ],
    )
    products_df = create_small_df(
        spark,
        {"product_key": "string", "category": "string", "datasource": "string"},
        [(item, category, "store-a") for item, category in item_categories.items()],
    )
    rows = collect_sorted_rows(recommend(purchases_df, products_df, top_k))
    for customer, items in customer_items.items():
        recommended = [item for key, _, item in rows if key == customer]
        expected_scores = sorted(
            (score(customer, item) for item in item_categories.keys() - items),
            reverse=True,
        )
        assert items.isdisjoint(recommended) and len(set(recommended)) == len(
            recommended
        )
        assert [score(customer, item) for item in recommended] == expected_scores[
            :top_k
        ]


def test_equivalent_customers_share_segment_in_small_dataset(spark, tmp_path):
    amounts = {"C1": -20, "C2": -5, "C3": 900}
    source = write_sources(
        tmp_path,
        a_customers=[make_customer(customer) for customer in amounts],
        a_orders=[make_order(customer, customer_id=customer) for customer in amounts],
        a_order_items=[
            make_order_item(customer, customer, line_total=amount)
            for customer, amount in amounts.items()
        ],
    )
    c1_segment, c2_segment, c3_segment = (
        row[-1] for row in collect_sorted_rows(customer_segments(spark, source))
    )
    assert c1_segment == c2_segment < c3_segment


def test_unrelated_complaints_get_different_topics(spark):
    reviews = [
        ("Garden", 1, "The parcel came late, courier lost it"),
        ("Home", 2, "The battery died, charger overheats"),
        ("Home", 5, "The colour is lovely"),
    ] * 30 + [("Home", 1, None), ("Home", 1, "?!")]
    schema = {"category": "string", "rating": "int", "review_text": "string"}
    topics_df = complaint_topics(
        create_small_df(spark, schema, reviews), topics=2
    ).filter("weight > 0.5")
    garden, home = collect_sorted_rows(
        topics_df, "category", "split(top_terms, ', ')", "mentions"
    )
    assert set(garden[1]) <= {"parcel", "came", "late", "courier", "lost"}
    assert set(home[1]) == {"battery", "died", "charger", "overheats"}
    assert garden[2] == home[2] == 30


def test_all_complaints_are_counted_regardless_of_vocabulary_size(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.models.topics.FEATURES", 1_000)
    reviews_df = spark.range(12_001).selectExpr(
        "if(id < 10000, 'Home', 'Garden') AS category",
        "1 AS rating",
        "concat('fault', id DIV 2) AS review_text",
    )
    mentions_df = (
        complaint_topics(reviews_df, topics=2).groupBy("category").sum("mentions")
    )
    assert collect_sorted_rows(mentions_df) == [("Garden", 2_001), ("Home", 10_000)]


def test_classify_text_keeps_feature_size_and_rejects_too_many_labels(
    spark, monkeypatch
):
    def raise_with_feature_size(estimator, train_df):
        raise InterruptedError(train_df.first().features.size)

    monkeypatch.setattr(learners.NaiveBayes, "fit", raise_with_feature_size)
    titles_df = spark.range(600).selectExpr("id", "concat('word', id) AS title")
    with pytest.raises(InterruptedError, match=str(learners.NUM_HASH_FEATURES)):
        learners.classify_text(titles_df.filter("id < 500"), titles_df, "title", "id")
    with pytest.raises(ValueError, match="too many"):
        learners.classify_text(titles_df, titles_df, "title", "id")
