"""Tests for product matching and customer record linkage. All names and contact details are synthetic."""

import random
from fractions import Fraction

import pytest

from tests.support.results import collect_sorted_rows, collect_sql_rows
from tests.support.sources import make_customer, write_sources
from tillhouse.analytics.identity import (
    customer_fuzzy_linkage,
    customer_identity_groups,
    link_similar_accounts,
)
from tillhouse.analytics.matching import cross_store_product_matches
from tillhouse.operators.columns import derive_columns
from tillhouse.operators.similarity import best_jaccard_matches
from tillhouse.plans.star import DIM_CUSTOMER
from tillhouse.plans.warehouse import ReplayWarehouse
from tillhouse.storage.frames import create_small_df

THRESHOLD = Fraction(7, 10)


def assert_best_matches(matches, queries, candidates):
    """Check `(id, match_id, similarity)` rows against brute-force pairwise Jaccard similarity."""

    def jaccard(left, right):
        return Fraction(len(left & right), len(left | right) or 1)

    best_scores = {
        i: max(jaccard(q, c) for c in candidates.values()) for i, q in queries.items()
    }
    expected = {
        i: float(score) for i, score in best_scores.items() if score >= THRESHOLD
    }
    assert len(matches) == len(expected) > 0
    assert {i: score for i, _, score in matches} == pytest.approx(expected)
    assert all(
        jaccard(queries[i], candidates[match_id]) == best_scores[i]
        for i, match_id, _ in matches
    )


def test_best_matches_are_exact_for_sets_of_any_size(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(16)]
    queries, candidates = (
        {
            set_id: set(rng.sample(vocabulary, rng.randint(0, 13)))
            for set_id in range(150)
        }
        for _ in range(2)
    )
    schema = {"id": "int", "words": "array<string>"}
    dfs = [
        create_small_df(
            spark,
            schema,
            [(set_id, sorted(tokens)) for set_id, tokens in token_sets.items()],
        )
        for token_sets in (queries, candidates)
    ]
    assert_best_matches(
        collect_sorted_rows(best_jaccard_matches(*dfs, THRESHOLD)), queries, candidates
    )


def test_store_b_products_match_most_similar_store_a_product(spark, rough_dir):
    name_tokens = {"store-a": {}, "store-b": {}}
    query = "SELECT datasource, product_key, product_name FROM gold_dim_product"
    for store, key, name in collect_sql_rows(rough_dir, query):
        name_tokens[store][key] = set(name.lower().split(" ")) - {""}
    matches = collect_sorted_rows(cross_store_product_matches(spark, rough_dir))
    assert_best_matches(matches, name_tokens["store-b"], name_tokens["store-a"])


def test_identity_groups_use_shared_contacts_and_ignore_placeholders(spark, tmp_path):
    source = write_sources(
        tmp_path,
        a_customers=[
            make_customer("C1", email="ada@home.example"),
            make_customer("C2", email=" ADA@home.example", phone="+999 12-34"),
            *(
                make_customer(f"X{n}", email="none@shop.example", phone="n/a")
                for n in range(11)
            ),
        ],
        b_customer_info=[make_customer("C3", phone="9991234")],
    )
    groups_df = customer_identity_groups(spark, source)
    assert groups_df.filter("group_size = 1 AND group_key = customer_key").count() == 11
    assert collect_sorted_rows(groups_df.filter("group_size > 1")) == [
        (key, "C1-store-a", 3) for key in ("C1-store-a", "C2-store-a", "C3-store-b")
    ]


def test_fuzzy_linkage_links_similar_accounts_unless_already_linked_by_contact(
    spark, tmp_path
):
    base_fields = {
        "first_name": "Zoë",
        "last_name": "Harlow",
        "address": "12 Mill Lane",
    }
    variants = {
        "accents": {"first_name": "ZOE", "address": "12, mill lane"},
        "name typo": {"last_name": "Harlov"},
        "new last name": {"last_name": "Quince"},
        "street typo": {"address": "12 Will Lane"},
        "same email": {"email": "A@shop.example"},
        "housemate": {"first_name": "Bertram"},
        "neighbour": {"address": "14 Mill Lane"},
        "namesake": {"zip_code": "99999"},
        "no street": {"address": ""},
    }
    source = write_sources(
        tmp_path,
        a_customers=[make_customer("A", **base_fields)],
        b_customer_info=[
            make_customer(case, **(base_fields | overrides))
            for case, overrides in variants.items()
        ],
    )
    assert collect_sorted_rows(customer_fuzzy_linkage(spark, source)) == [
        ("accents-store-b", "A-store-a", 1.0, 1.0),
        ("name typo-store-b", "A-store-a", pytest.approx(8 / 9), 1.0),
        ("new last name-store-b", "A-store-a", pytest.approx(3 / 9), 1.0),
        ("street typo-store-b", "A-store-a", 1.0, pytest.approx(9 / 10)),
    ]


def test_fuzzy_linkage_recall_for_same_zip_code_with_contacts_masked(spark, sample_dir):
    true_pairs = collect_sql_rows(
        sample_dir,
        """SELECT a.customer_key, b.customer_key
           FROM customer_identity_groups g
           JOIN gold_dim_customer a USING (customer_key)
           JOIN gold_dim_customer b ON b.customer_key = g.group_key
           WHERE a.customer_key <> b.customer_key AND a.zip_code = b.zip_code""",
    )
    mask_exprs = {"email": "customer_key", "phone": "string(NULL)"}
    customers_df = derive_columns(
        ReplayWarehouse(spark, sample_dir).gold(DIM_CUSTOMER), mask_exprs
    )
    linked_keys = dict(
        collect_sorted_rows(
            link_similar_accounts(customers_df), "customer_key", "linked_key"
        )
    )
    true_positives = sum(
        linked_keys.get(left, left) == linked_keys.get(right, right)
        for left, right in true_pairs
    )
    assert true_positives >= 0.95 * len(true_pairs) > 0
