import random
import string
from collections import Counter

import pytest

from daywright.llm.line_dedup import (
    LineIndex,
    drop_lines,
    hash_lines,
    remove_common_lines,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, lower_ascii
from tests.stops import fail_first_attempt


def reference_dedup(texts, min_docs):
    def normalise_line(line):
        return lower_ascii(line.strip(string.whitespace))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in doc_lines for key in set(map(normalise_line, lines)) if key
    )
    deduped = [
        [line for line in lines if doc_counts[normalise_line(line)] < min_docs]
        for lines in doc_lines
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for retained, lines in zip(deduped, doc_lines)
    ]


def random_texts(count):
    rng = random.Random(9)

    def random_line():
        word = rng.choice(["line", "LINE", "é", "É", "Aé", "aé", "\xa0line"])
        prefix = rng.choice(["", " ", "\t\x0b"])
        suffix = rng.choice("\r ")
        return f"{prefix}{word} {rng.randrange(12)}{suffix}"

    return [
        "\n".join(rng.choice([random_line(), random_line(), " "]) for _ in range(5))
        for _ in range(count)
    ]


def test_matches_brute_force_on_random_and_edge_case_rows(spark, no_broadcasts):
    long_text = "\n".join(f"own {n}\nline 1\nonly here" for n in range(30_000))
    texts = [*random_texts(60), None, "", "\n", long_text, *["copied"] * 4]
    docs = documents(spark, [(None, text) for text in texts])
    docs = docs.withColumnsRenamed(
        {"lang": "n_lines", "source": "text_key", "n_chars": "doc"}
    )
    deduped_df = remove_common_lines(docs, min_docs=4, batches=3, fanout=2)
    assert deduped_df.columns == [
        *docs.columns,
        "n_dropped",
    ] and "Python" not in get_physical_plan(deduped_df)
    assert collect_sorted_rows(
        deduped_df.select("text", "n_lines", "n_dropped")
    ) == sorted(reference_dedup(texts, 4))


def test_index_compacts_by_level_and_adds_batches_idempotently(
    spark, setting, tmp_path
):
    texts = random_texts(50)
    docs = documents(spark, enumerate(texts))
    for batch_id, expected_levels in enumerate([[0], [1], [1, 0], [2], [2, 0]]):
        setting("spark.sql.shuffle.partitions", str(2 + batch_id))
        index = LineIndex(spark, str(tmp_path), min_docs=3, fanout=2)
        index.add(
            batch_id,
            fail_first_attempt(hash_lines(docs.filter(docs.doc_id % 5 == batch_id))),
        )
        index.add(0, hash_lines(docs))
        assert [run.level for run in index.runs()] == expected_levels
    deduped_df = drop_lines(docs, hash_lines(docs), index.common_lines())
    assert collect_sorted_rows(
        deduped_df.select("text", "n_lines", "n_dropped")
    ) == sorted(reference_dedup(texts, 3))
    with pytest.raises(ValueError, match="next batch is 5"):
        index.add(7, hash_lines(docs))
    with pytest.raises(ValueError, match="another min_docs"):
        LineIndex(spark, str(tmp_path), min_docs=4)


def test_run_excludes_known_common_lines_and_requires_success_marker(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=1)
    assert index.common_lines().isEmpty()
    index.add(0, hash_lines(documents(spark, [(1, "a\nb")])))
    index.add(1, hash_lines(documents(spark, [(2, "B\nc")])))
    first_run, second_run = index.runs()
    assert spark.read.parquet(f"{tmp_path}/{second_run.name}").count() == 1
    (tmp_path / second_run.name / "_SUCCESS").unlink()
    assert index.runs() == [first_run]


def test_empty_input(spark):
    assert remove_common_lines(documents(spark, []), batches=2, fanout=2).isEmpty()
