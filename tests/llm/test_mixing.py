from collections import Counter

import numpy as np
import pytest

from forgepulse.llm.mixing import mix_sources
from forgepulse.llm.queries import source_mix
from tests.llm.support import collect_by_id, documents, spaced_words, spark_hash, table
from tests.support import rows

WEIGHTS_SCHEMA = "source string, weight int"


def reference_budget_allocation(sizes, weights, budget, epochs):
    """Allocate the budget by weight, capping sources at their epoch limit and redistributing the excess."""
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        over_limit = {s for s in uncapped if scale * weights[s] > epochs * sizes[s]}
        if not over_limit:
            return targets | {s: scale * weights[s] for s in uncapped}
        targets |= {s: epochs * sizes[s] for s in over_limit}
        uncapped -= over_limit


def reference_apportionment(targets, block_size, shards, divisor=lambda n: 2 * n + 1):
    """Apportion blocks per (source, shard) by highest quotient (Sainte-Lague by default); ties go by source order."""
    sources = sorted(
        (source for source in targets if targets[source]),
        key=lambda s: (s is not None, s),
    )
    total_blocks = int(sum(targets.values()) / block_size + 0.5)
    allocated = Counter()
    quotas = Counter()
    for shard in range(shards):
        while allocated.total() < (shard + 1) * total_blocks // shards:
            next_source = max(
                sources, key=lambda source: targets[source] / divisor(allocated[source])
            )
            allocated[next_source] += 1
            quotas[next_source, shard] += 1
    return quotas + Counter(
        (source, shards - 1) for source in sources if not allocated[source]
    )


def reference_sampled_words(docs, quotas, block_size, epochs=2, seed=0):
    """Count the words sampled per document: shuffle each source, repeat it per epoch, and take its block quota."""
    sampled = Counter()
    for source in {source for source, _ in quotas}:
        shuffled_docs = sorted(
            (spark_hash(np.int32(seed), i), i, text)
            for i, text, src in docs
            if src == source
        )
        word_doc_ids = [
            i for _, i, text in shuffled_docs for _ in spaced_words(text)
        ] * epochs
        sampled.update(
            word_doc_ids[
                : block_size
                * sum(blocks for (src, _), blocks in quotas.items() if src == source)
            ]
        )
    return sampled


def collect_quotas(mix):
    return {(source, shard): blocks for source, shard, blocks in rows(mix.quotas)}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 300 + ["small"] * 20 + [None] * 70 + ["unweighted"] * 10
    empty_docs = [(None, None, "en", "big"), (None, " ", "en", "wordless")]
    return documents(
        spark,
        [(i, "word " * 10, "en", source) for i, source in enumerate(sources)]
        + empty_docs,
    )


@pytest.fixture(scope="module")
def weights(spark):
    records = [
        ("big", 1),
        ("big", 2),
        ("small", 5),
        (None, 1),
        ("wordless", 9),
        ("absent", 9),
        ("unweighted", None),
    ]
    return spark.createDataFrame(records, WEIGHTS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs, weights):
    return mix_sources(docs, weights, budget=1.0, max_epochs=2, shards=3, block_size=8)


def test_redistributes_excess_budget_from_capped_source(mix):
    per_source_df = mix.documents.groupBy("source", "source_size", "target").sum(
        "taken"
    )
    actual = rows(per_source_df)
    assert [row[:3] for row in actual] == [
        (None, 700, 900),
        ("big", 3000, 2700),
        ("small", 200, 400),
        ("unweighted", 100, 0),
        ("wordless", 0, 0),
    ]
    assert all(abs(sampled - target) < 8 for _, _, target, sampled in actual)


def test_source_is_exhausted_before_next_epoch(mix):
    histogram = Counter(rows(mix.documents.filter("source IS NULL"), "taken"))
    assert (
        min(histogram) == (10,)
        and max(histogram) == (20,)
        and histogram[(10,)] + histogram[(20,)] >= 69
    )
    copies = Counter(doc_id for (doc_id,) in rows(mix.draws, "doc_id"))
    assert copies == +Counter(
        {doc_id: (n + 5) // 10 for doc_id, n in rows(mix.documents, "doc_id", "taken")}
    )


@pytest.mark.parametrize("block_size", [1, 470, 800])
def test_sampling_follows_sainte_lague_apportionment(docs, weights, block_size):
    mix = mix_sources(
        docs, weights, budget=1.0, max_epochs=2, shards=3, block_size=block_size
    )
    targets = {None: 900, "big": 2700, "small": 400}
    quotas = reference_apportionment(targets, block_size, 3)
    doc_rows = rows(docs.dropna(subset="doc_id"), "doc_id", "text", "source")
    assert collect_quotas(mix) == quotas
    sampled = +Counter(dict(rows(mix.documents, "doc_id", "taken")))
    assert sampled == reference_sampled_words(doc_rows, quotas, block_size)
    if block_size == 800:
        assert sampled != reference_sampled_words(
            doc_rows,
            reference_apportionment(targets, block_size, 3, lambda n: n + 1),
            block_size,
        )


def test_ties_go_to_first_source_and_unallocated_source_gets_extra_block(spark):
    sources = ["b"] * 10 + [None] * 10 + ["a"] * 10 + ["tiny"]
    docs = documents(
        spark, [(i, "word " * 10, "en", source) for i, source in enumerate(sources)]
    )
    weights = spark.createDataFrame(
        [(source, 1) for source in set(sources)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(docs, weights, budget=1.0, max_epochs=2, shards=5, block_size=60)
    assert collect_quotas(mix) == dict.fromkeys(
        [(None, 0), ("a", 1), ("b", 2), (None, 3), ("a", 4), ("tiny", 4)], 1
    )
    assert rows(mix.documents.groupBy("source").sum("taken")) == [
        (None, 120),
        ("a", 120),
        ("b", 60),
        ("tiny", 20),
    ]
    assert rows(mix.draws.filter("source = 'tiny'"), "epoch", "mix_shard") == [
        (0, 4),
        (1, 4),
    ]
    assert rows(mix.draws.groupBy("mix_shard").count()) == [
        (0, 6),
        (1, 6),
        (2, 6),
        (3, 6),
        (4, 8),
    ]


def test_sample_depends_on_seed_but_not_partitioning(
    docs, weights, mix, small_groups_are_hot
):
    def collect_sample(seed):
        return rows(
            mix_sources(docs.repartition(4), weights, 1.0, 2, 3, seed, 8).documents,
            "doc_id",
            "taken",
        )

    assert (
        collect_sample(0) == rows(mix.documents, "doc_id", "taken") != collect_sample(1)
    )


def test_source_mix_report_meets_targets(spark, small):
    docs = table(small)
    sizes = Counter()
    sampled = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(spaced_words(doc["text"]))
    targets = reference_budget_allocation(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    actual = collect_by_id(source_mix(spark, small))
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert row[1:4] == (
            len(spaced_words(doc["text"])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled[source] += row.taken
    assert sampled == pytest.approx(targets, rel=0.005)
    quotas = reference_apportionment(
        {row.source: row.target for row in actual.values()}, block_size=16, shards=24
    )
    expected = reference_sampled_words(
        [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs],
        quotas,
        block_size=16,
    )
    for doc_id, row in actual.items():
        assert (row.taken, row.quotas) == (
            expected[doc_id],
            [quotas[row.source, shard] for shard in range(24)],
        )
