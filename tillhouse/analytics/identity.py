"""Customer identity resolution within and across stores."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.text import plain_letters
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import shuffle_join, split_by_bloom_filter
from tillhouse.operators.similarity import edit_similarity, single_deletion_variants
from tillhouse.plans.star import DIM_CUSTOMER
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

MAX_ACCOUNTS_PER_CONTACT = 10
"""Emails or phones shared by more accounts are treated as placeholders, e.g. a store's email."""


def find_shared_contacts(accounts: DataFrame) -> DataFrame:
    """Return one row per account and shared email or phone, excluding placeholders.

    `first_holder` is the smallest customer key among the accounts sharing the contact.
    """
    contacts = accounts.selectExpr(
        "customer_key",
        "stack(2, 'email', lower(trim(email)), 'phone', regexp_replace(phone, '[^0-9]', ''))"
        " AS (kind, contact)",
    ).filter("contact <> ''")
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(*exprs(first_holder="min(customer_key)", holders="count(*)"))
        .filter(f"holders BETWEEN 2 AND {MAX_ACCOUNTS_PER_CONTACT}")
    )
    return shuffle_join(contacts, shared_contacts, ["contact", "kind"])


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts into connected components by shared email or phone number.

    Emails are trimmed and lowercased, and phone numbers are normalised to digits. Each group is
    identified by its smallest customer key. Unlinked accounts form singleton groups.
    """
    customers = open_warehouse(spark, location).gold(DIM_CUSTOMER)
    accounts = materialize(customers.select("customer_key", "email", "phone"))
    edges = find_shared_contacts(accounts).selectExpr(
        "customer_key AS node", "first_holder AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_key")
    return accounts.join(components, "customer_key", "left").selectExpr(
        "customer_key",
        "coalesce(component, customer_key) AS group_key",
        "coalesce(component_size, 1) AS group_size",
    )


def customer_fuzzy_linkage(spark: SparkSession, location: str) -> DataFrame:
    """Propose fuzzy name and address matches between accounts that share no email or phone."""
    return link_similar_accounts(open_warehouse(spark, location).gold(DIM_CUSTOMER))


def link_similar_accounts(customers: DataFrame) -> DataFrame:
    """Link each fuzzy-matched account to its canonical account, unless they share a contact.

    Case, accents, spaces and punctuation are ignored. Accounts with the same zip code and house
    number match if their names differ by at most one typo and their streets share a Soundex code.
    Because last names can change, they also match if their first names are equal and their streets
    differ by at most one typo. Each connected component is treated as one person, whose canonical
    account has the smallest key. Returns `customer_key` and `linked_key`, with `name_similarity`
    and `address_similarity` for assessing match quality.

    Each account is linked to the smallest key sharing its match signature, so a high-frequency
    address or name produces one link per account rather than one per pair.
    """
    accounts = materialize(
        customers.selectExpr(
            "customer_key",
            "email",
            "phone",
            f"{plain_letters('first_name')} AS first_name",
            f"{plain_letters('concat(first_name, last_name)')} AS name",
            f"{plain_letters('address')} AS street",
            "regexp_replace(address, '[^0-9]', '') AS house",
            "trim(zip_code) AS zip_code",
        )
    )
    eligible_accounts = accounts.filter("first_name <> '' AND street <> ''")
    components = connected_components(_build_fuzzy_links(eligible_accounts))
    links = components.filter("node <> component").selectExpr(
        "node AS customer_key", "component AS linked_key"
    )
    # collect_list is bounded: each account has at most two contacts.
    contacts = (
        find_shared_contacts(accounts)
        .groupBy("customer_key")
        .agg(*exprs(contacts="collect_list(struct(kind, contact))"))
    )
    account_details = accounts.join(
        contacts.hint("merge"), "customer_key", "left"
    ).selectExpr(
        "customer_key",
        "struct(name, concat(house, street) AS address, contacts) AS own",
    )
    linked_details = account_details.toDF("linked_key", "linked")
    return (
        shuffle_join(
            links.join(account_details.hint("merge"), "customer_key"),
            linked_details,
            ["linked_key"],
        )
        .filter("arrays_overlap(own.contacts, linked.contacts) IS NOT true")
        .selectExpr(
            "customer_key",
            "linked_key",
            f"{edit_similarity('own.name', 'linked.name')} AS name_similarity",
            f"{edit_similarity('own.address', 'linked.address')} AS address_similarity",
        )
    )


def _build_fuzzy_links(accounts: DataFrame) -> DataFrame:
    """Link exact matches, then fuzzy-match only within blocks with multiple distinct records."""
    blocking_keys = ["zip_code", "house"]
    exact_match_keys = [*blocking_keys, "street", "first_name", "name"]
    distinct_records = materialize(
        accounts.groupBy(*exact_match_keys).agg(*exprs(node="min(customer_key)"))
    )
    exact_links = shuffle_join(accounts, distinct_records, exact_match_keys).selectExpr(
        "node", "customer_key AS other"
    )

    candidate_blocks = (
        distinct_records.groupBy(*blocking_keys).count().filter("count > 1")
    )
    name_variants = single_deletion_variants("name")
    street_variants = single_deletion_variants("street")
    signatures = (
        shuffle_join(distinct_records, candidate_blocks, blocking_keys, "left_semi")
        .selectExpr(
            "node",
            *blocking_keys,
            f"stack(2, soundex(street), {name_variants}, first_name, {street_variants}) AS (fixed_part, variants)",
        )
        .selectExpr("* EXCEPT (variants)", "explode(variants) AS variant")
    )
    signature_keys = ["variant", "fixed_part", *blocking_keys]
    shared_signatures = materialize(
        signatures.groupBy(*signature_keys)
        .agg(*exprs(other="min(node)", holders="count(*)"))
        .filter("holders > 1")
    )
    candidates, _ = split_by_bloom_filter(signatures, shared_signatures, signature_keys)
    return exact_links.union(
        shuffle_join(candidates, shared_signatures, signature_keys).select(
            "node", "other"
        )
    )
