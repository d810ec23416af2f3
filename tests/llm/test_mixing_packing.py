"""Source mixes and length batches on made-up texts."""

import itertools

from churnspark.llm.length_buckets import best_boundaries, packed
from churnspark.llm.mixing import copies_to_take, mixed, source_targets

SCHEMA = "doc_id bigint, text string, source string, times int"


def docs(spark):
    rows = [(i, "w " * (i % 13 + 1), f"s{i % 3}", 0) for i in range(900)]
    return spark.createDataFrame(
        [*rows, (900, None, "s0", 0), (901, "a b", None, 0), (None, "a", "s1", 0), (5, "w w", "s2", 0)], SCHEMA)


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size bigint")
    got = {r.source: round(r.target, 6) for r in source_targets(sizes, (5, 2, 1), 3).collect()}
    left = 1200 - 30  # a stops at 30; b, c and null have weights 2, 1 and 5
    assert got["a"] == 30 and got[None] == 270 and got["b"] == 300
    assert got["c"] == round(left - 270 - 300, 6)


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    table = docs(spark)
    rows = copies_to_take(table).collect()
    assert len(rows) == table.count() and max(r.copies for r in rows) <= 3
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.source_size, r.target)),
                                      key=lambda r: (r.source_size, r.target)):
        group = list(group)
        assert abs(sum(r.copies * r.size for r in group) - group[0].target) <= 13
    again = copies_to_take(table.repartition(5)).collect()
    order = lambda r: (r.doc_id or -1, r.size, r.copies)
    assert sorted(map(order, rows)) == sorted(map(order, again))


def test_mixed_repeats_whole_rows(spark):
    out = mixed(docs(spark))
    assert out.columns == ["doc_id", "text", "source", "times"]
    counts = out.groupBy("doc_id").count().collect()
    assert max(r["count"] for r in counts if r.doc_id != 5) <= 3
    assert mixed(docs(spark).limit(0)).count() == 0


def test_documents_without_ids_are_taken_one_by_one(spark):
    rows = [(None, f"t{i} " * (i % 7 + 1), f"s{i % 3}", 0) for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert mixed(table).count() == sum(r.copies for r in copies_to_take(table).collect())


def test_boundaries_have_the_least_padding():
    lengths, counts = [1, 2, 5, 6, 9, 14, 15], [4, 1, 7, 2, 2, 1, 3]

    def padded(ends):
        return sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))

    for k in (1, 2, 3, 9):
        choices = [(*c, 15) for r in range(min(k, 7)) for c in itertools.combinations(lengths[:-1], r)]
        ends = best_boundaries(lengths, counts, k)
        assert len(ends) <= k and padded(ends) == min(map(padded, choices))


def test_batches_hold_every_row_within_the_budget(spark):
    rows = packed(docs(spark), buckets=4, token_budget=60, keep=("text",)).collect()
    assert len(rows) == 904
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches.setdefault(r.batch, []).append(r.padded_length)
    assert all(sum(b) <= 60 and len(set(b)) == 1 for b in batches.values())
    assert packed(docs(spark).limit(0)).count() == 0


def test_kept_columns_may_have_any_name_and_copies_part(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS doc_id", "repeat('word ', 10) AS text", "'a' AS bucket", "7 AS n_tokens", "8 AS chunk")
    found = packed(rows, token_budget=100, keep=rows.columns)
    assert found.columns == ["doc_id", "text", "bucket", "n_tokens", "chunk", "n_tokens_", "bucket_", "padded_length", "batch"]
    assert found.where("bucket = 'a' AND n_tokens = 7 AND chunk = 8 AND n_tokens_ = 10").count() == 3000
    assert found.groupBy("batch").count().agg({"count": "max"}).first()[0] <= 10
    assert found.groupBy("doc_id", "batch").count().where("count > 1").count() == 0
