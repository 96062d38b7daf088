"""Tests for near duplicates, identity clusters and golden records. All names, addresses and numbers are synthetic."""

from datetime import date
from hashlib import md5
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.comparison import edit_distance, run_sql
from tests.tables import NOW, make_customer, create_df
from tillhouse.plans.identity.clusters import build_identity_clusters
from tillhouse.plans.identity.golden import (
    find_candidate_account_pairs,
    resolve_identities,
)
from tillhouse.plans.identity.queries import customer_near_duplicates
from tillhouse.plans.identity.survivorship import (
    aggregate_account_values,
    select_surviving_values,
    build_customer_records,
)
from tillhouse.schemas import RAW_CUSTOMERS, SOURCE_CUSTOMERS
from tillhouse.sources.tables import read_table
from tillhouse.sqlspec import load_statement


def brute_force_matches(data_dir):
    customers = []
    for row in run_sql(load_statement("conformed_rows"), data_dir).to_pylist():
        first_name, last_name, country = (
            (row["raw"][name] or "").strip(" ").lower()
            for name in ("col8", "col9", "col14")
        )
        if (
            row["c_customer_sk"] is not None
            and row["c_birth_date"]
            and first_name
            and last_name
            and country
        ):
            customers.append(
                (
                    row["c_customer_sk"],
                    (row["c_birth_date"], country),
                    f"{first_name} {last_name}",
                )
            )
    distances = {}
    for (key, blocking_key, name), (
        other_key,
        other_blocking_key,
        other_name,
    ) in combinations(sorted(customers), 2):
        if key != other_key and blocking_key == other_blocking_key:
            distances[key, other_key] = min(
                edit_distance(name, other_name), distances.get((key, other_key), 3)
            )
    return sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def test_near_duplicates_match_brute_force_results(spark, awkward_dir, medium_dir):
    for data_dir in (awkward_dir, medium_dir):
        expected = brute_force_matches(data_dir)
        assert (
            expected
            and sorted(map(tuple, customer_near_duplicates(spark, data_dir).collect()))
            == expected
        )


def test_shared_contact_links_ten_accounts_but_not_eleven(spark):
    rows = [make_customer(key, None, email=" Shared@mail.example") for key in range(10)]
    rows += [make_customer(key, None, phone="000-000") for key in range(20, 31)]
    rows += [make_customer(40, None, email="123"), make_customer(41, None, phone="123")]
    clusters_df = build_identity_clusters(create_df(spark, SOURCE_CUSTOMERS, rows))
    sizes = dict(clusters_df.select("customer_id", "cluster_size").collect())
    assert sizes == {
        row["customer_id"]: 10 if row["customer_id"] < 10 else 1 for row in rows
    }


def test_identities_resolve_across_sources_without_shared_keys(spark, medium_dir):
    offset = 1_000_000
    source_df = read_table(spark, medium_dir, "source_customers")
    raw_df = read_table(spark, medium_dir, "raw_customers").withColumn(
        "col0", col("col0") + offset
    )
    person_ids = dict(
        resolve_identities(source_df, raw_df, NOW)
        .accounts.select("customer_id", "person_id")
        .dropna()
        .collect()
    )
    common_keys = [key for key in person_ids if key + offset in person_ids]
    match_count = sum(
        person_ids[key] == person_ids[key + offset] for key in common_keys
    )
    assert match_count > 0.9 * len(common_keys)
    assert len({person_ids[key] for key in common_keys}) > 0.9 * len(common_keys)


def test_golden_record_applies_survivorship_without_merging_household_members(
    spark, small_dir
):
    def make_raw_customer(key, month, last_name, email):
        person = {
            "col8": "Quilla",
            "col9": last_name,
            "col11": "7",
            "col12": "5",
            "col13": "1981",
        }
        return {"col0": key, **person, "col16": email, "year": "2024", "month": month}

    household = {"last_name": "Featherby", "phone": "+999 555 0100"}
    source_rows = [
        make_customer(
            9001,
            "2024-01-01",
            first_name="Quilla",
            email="New@Mail.Example",
            **household,
        ),
        make_customer(
            9003,
            "2024-01-01",
            first_name="Bertram",
            email="bertram@mail.example",
            **household,
        ),
    ]
    raw_rows = [
        make_raw_customer(9001, "1", "Featherby", "old@mail.example"),
        make_raw_customer(9002, "2", "Fetherby", "old@mail.example"),
        make_raw_customer(None, "3", "Featherby", None),
    ]
    identities = resolve_identities(
        read_table(spark, small_dir, "source_customers").union(
            create_df(spark, SOURCE_CUSTOMERS, source_rows)
        ),
        read_table(spark, small_dir, "raw_customers").union(
            create_df(spark, RAW_CUSTOMERS, raw_rows)
        ),
        NOW,
    )
    quilla, bertram = (
        identities.records.where("customer_id > 9000").orderBy("customer_id").collect()
    )
    assert (quilla.accounts, quilla.records, bertram.accounts) == (3, 4, 1)
    assert (quilla.last_name, quilla.email, quilla.phone) == (
        "Featherby",
        "new@mail.example",
        "9995550100",
    )
    assert quilla.birth_date == date(1981, 5, 7)


def test_every_record_belongs_to_exactly_one_person(spark, awkward_dir, as_if_large):
    source_df, raw_df = (
        read_table(spark, awkward_dir, name)
        for name in ("source_customers", "raw_customers")
    )
    golden_records = resolve_identities(source_df, raw_df, NOW).records.toPandas()
    assert (
        golden_records.person_id.is_unique
        and golden_records.records.sum() == source_df.count() + raw_df.count()
    )


def make_customer_with_fixed_birth_date(key, first_name, last_name, email=None):
    fixed_fields = {
        "col11": "7",
        "col12": "5",
        "col13": "1981",
        "year": "2024",
        "month": "1",
    }
    return {
        "col0": key,
        "col8": first_name,
        "col9": last_name,
        "col16": email,
        **fixed_fields,
    }


@pytest.mark.parametrize("names", [2, 33, 5000])
def test_candidate_pairs_are_independent_of_block_size(spark, names):
    unrelated_rows = [
        make_customer_with_fixed_birth_date(
            key, "Ann", md5(bytes(key)).hexdigest()[:14]
        )
        for key in range(2, names)
    ]
    raw_rows = [
        make_customer_with_fixed_birth_date(0, "Quilla", "Featherstone"),
        make_customer_with_fixed_birth_date(1, "Quilla", "Fetherstoan"),
        *unrelated_rows,
    ]
    values_df = aggregate_account_values(
        build_customer_records(
            create_df(spark, SOURCE_CUSTOMERS, []),
            create_df(spark, RAW_CUSTOMERS, raw_rows),
            NOW,
        )
    )
    (pair,) = find_candidate_account_pairs(
        values_df, select_surviving_values(values_df, "account")
    ).collect()
    assert (int(pair.account_a[1:], 16), int(pair.account_b[1:], 16), pair.shared) == (
        0,
        1,
        ["birth_date"],
    )


def test_same_birth_date_accounts_are_candidates_if_each_name_differs_by_at_most_a_third(
    spark,
):
    names = [
        ("Isorezen", "Halamendicksen"),
        ("Isorezen", "Haamendick"),
        ("Bartholomew", "Featherstone"),
        ("Bartolomeu", "Fetherstoan"),
        ("Quilla", "Wintersgillham"),
        ("Quilla", "Wintersgi"),
    ]
    raw_rows = [
        make_customer_with_fixed_birth_date(key, *name)
        for key, name in enumerate(names)
    ]
    values_df = aggregate_account_values(
        build_customer_records(
            create_df(spark, SOURCE_CUSTOMERS, []),
            create_df(spark, RAW_CUSTOMERS, raw_rows),
            NOW,
        )
    )
    pairs = find_candidate_account_pairs(
        values_df, select_surviving_values(values_df, "account")
    ).collect()
    assert sorted(
        (int(pair.account_a[1:], 16), int(pair.account_b[1:], 16)) for pair in pairs
    ) == [(0, 1), (2, 3)]


def test_contact_is_retained_for_eleven_accounts_of_one_person_but_not_eleven_people(
    spark, small_dir
):
    raw_rows = [
        make_customer_with_fixed_birth_date(
            key, "Quilla", "Featherby", "quilla@mail.example"
        )
        for key in range(9000, 9011)
    ]
    source_rows = [
        make_customer(key, None, phone="+999 555 0100") for key in range(9000, 9011)
    ]
    source_rows += [
        make_customer(key, None, first_name=f"{key}" * 3, email="none@mail.example")
        for key in range(9100, 9111)
    ]
    identities = resolve_identities(
        read_table(spark, small_dir, "source_customers").union(
            create_df(spark, SOURCE_CUSTOMERS, source_rows)
        ),
        read_table(spark, small_dir, "raw_customers").union(
            create_df(spark, RAW_CUSTOMERS, raw_rows)
        ),
        NOW,
    )
    quilla, *others = (
        identities.records.where("customer_id >= 9000").orderBy("customer_id").collect()
    )
    assert (quilla.accounts, quilla.email, quilla.phone) == (
        11,
        "quilla@mail.example",
        "9995550100",
    )
    assert [person.email for person in others] == [None] * 11
