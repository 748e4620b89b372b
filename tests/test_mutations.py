"""Tests for key-based mutations against pure Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from forgelake.operators import mutations
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.mutations import EVENT_KEY, RecordKey
from forgelake.schema import LONG, TEXT, extended
from tests.builders import SLIM_SCHEMA, at, count_rows, event, make_df, make_string_df

SCHEMA = extended(SLIM_SCHEMA, seq=LONG, commit_time=TEXT)


def generate_random_rows(seed: int, login_prefix: str) -> list[dict]:
    """Generate rows where about a third share one id. Unique logins identify which rows are retained."""
    rng = random.Random(seed)
    ids = [None, "", "\t", "1 "] + ["1"] * 12 + [str(number) for number in range(2, 22)]
    event_types = ["A", "B", None]
    times = [None, "", at(9), at(10)]
    return [
        event(
            *map(rng.choice, (ids, event_types, times)),
            login=f"{login_prefix}{seq}",
            seq=seq,
        )
        for seq in range(70)
    ]


def get_expected_logins(
    rows: list[dict], key_columns: tuple[str, ...], batch: list[dict]
) -> Counter:
    """Count the logins left after deduplicating ``rows`` for only the keys in ``batch``. Later rows win ties."""
    keys = {
        tuple(row[name] for name in key_columns)
        for row in batch
        if (row["id"] or "").strip()
    }
    latest_logins = {}
    for row in sorted(
        rows, key=lambda row: (row["created_at"] is not None, row["created_at"] or "")
    ):
        key = tuple(row[name] for name in key_columns)
        login = row["actor"]["login"]
        latest_logins[key if key in keys else login] = login
    return Counter(latest_logins.values())


@pytest.mark.parametrize("columns", [("id",), ("type", "id")])
def test_upsert_keeps_latest_row_per_batch_key(spark, scratch, either_join, columns):
    stored = generate_random_rows(1, "stored")
    batch = generate_random_rows(2, "incoming")[:30]
    key, order = RecordKey(columns), ["seq"]
    changes = mutations.upsert(
        make_df(spark, stored, SCHEMA),
        make_df(spark, batch, SCHEMA),
        scratch,
        key,
        order,
        order,
    )
    expected = get_expected_logins(stored + batch, columns, batch)
    assert count_rows(changes.result(), "actor.login") == expected
    assert (
        count_rows(changes.removed, "actor.login")
        == Counter(row["actor"]["login"] for row in stored) - expected
    )


def test_both_deduplication_methods_match_reference(spark, scratch, either_join):
    rows = generate_random_rows(3, "row")
    df = make_df(spark, rows, SCHEMA)
    expected = get_expected_logins(rows, ("id",), rows)
    assert (
        count_rows(mutations.deduplicate_by_key(df, arrival=["seq"]), "actor.login")
        == expected
    )
    assert (
        count_rows(
            mutations.deduplicate(df, scratch, EVENT_KEY, ["seq"]).result(),
            "actor.login",
        )
        == expected
    )


def test_upsert_breaks_ties_by_content_without_arrival_order(spark, scratch):
    tied_rows = [event("1", login="ann"), event("1", login="bo")]
    for batch in (tied_rows, tied_rows[::-1]):
        merged_df = mutations.upsert(
            make_df(spark, []), make_df(spark, batch), scratch
        ).result()
        assert count_rows(merged_df, "actor.login") == {"bo": 1}


def test_update_evaluates_all_assignments_against_original_row(spark):
    df = make_df(spark, [event("1", payload={"action": "opened", "number": 7})], SCHEMA)
    assignments = {
        "actor.login": col("payload.action"),
        "payload.action": col("actor.login"),
    }
    updated = (
        mutations.update_where(df, col("payload.action") == "opened", assignments, "c2")
        .result()
        .first()
    )
    assert (updated.actor.login, updated.payload, updated.commit_time) == (
        "opened",
        ("ann", 7),
        "c2",
    )


def test_update_populates_null_struct_only_for_non_null_value(spark):
    df = make_df(spark, [event("1"), event("2")], SCHEMA)
    assignments = {"payload.action": when(col("id") == "1", "closed")}
    updated_df = mutations.update_where(df, lit(True), assignments, "c2").result()
    assert dict(updated_df.select("id", "payload").collect()) == {
        "1": ("closed", None),
        "2": None,
    }


def test_update_never_decreases_event_time(spark):
    df = make_df(
        spark,
        [event("1", time=None), event("2", time=at(10)), event("3", time=at(11))],
        SCHEMA,
    )
    changes = mutations.update_where(df, lit(True), {"created_at": lit(at(10))}, "c2")
    assert dict(changes.result().select("id", "commit_time").collect()) == {
        "1": "c2",
        "2": "c2",
        "3": None,
    }


@pytest.mark.parametrize("field", ["payload.nothing", "id.deeper"])
def test_update_rejects_unknown_field(spark, field):
    with pytest.raises(ValueError, match="cannot assign"):
        mutations.update_where(
            make_df(spark, [], SCHEMA), lit(True), {field: lit("x")}, "c2"
        )


def test_blank_ids_match_nothing(spark, scratch, either_join):
    df = make_df(spark, [event(key) for key in ("1", "1", "01", "", None)])
    keys_df = make_string_df(spark, "id", ["1", "1", "", None, "9"])
    assert count_rows(mutations.find_by_id(df, keys_df, scratch), "id") == {"1": 2}
    assert count_rows(mutations.delete_keys(df, keys_df, scratch).result(), "id") == {
        "01": 1,
        "": 1,
        None: 1,
    }


def test_erasure_matches_exact_login_and_counts_rows_for_every_subject(
    spark, scratch, either_join
):
    df = make_df(
        spark,
        [event("1", login=login) for login in ("ann", "ann", "Ann", "ann ", None)],
    )
    subjects = ErasureSubjects(
        make_string_df(spark, "login", ["ann", "ann", "nobody", None]), scratch
    )
    assert count_rows(subjects.excluded_from(df), "actor.login") == {
        "Ann": 1,
        "ann ": 1,
        None: 1,
    }
    assert count_rows(subjects.row_counts({"events": df})) == {
        ("ann", 2): 1,
        ("nobody", 0): 1,
    }
