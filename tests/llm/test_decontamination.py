import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daywright.llm.decontamination import (
    _Items,
    _Shard,
    remove_contaminated,
    with_contamination,
)
from daywright.llm.suffix_array import SuffixArray
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles
from tests.llm.corpora import documents, lower_ascii, generate_text, table

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_search(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for item_start, doc_start in np.ndindex(len(item), len(words)):
            matches = [a == b for a, b in zip(item[item_start:], words[doc_start:])]
            length = [*matches, False].index(False)
            if length >= min(window, len(item)):
                hit_positions.update(range(doc_start, doc_start + length))
                item_ids.add(str(item_id))
                longest_match = max(longest_match, length)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {"None"}),
        longest_match,
        hit_positions,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.sampled_from([3, 2**40]))
def test_suffix_array_is_sorted(ids, sentinel):
    ids = [*ids, *ids, sentinel]
    expected = sorted(range(len(ids)), key=lambda start: ids[start:])
    assert SuffixArray(np.array(ids)).order.tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_matches_brute_force_on_random_texts(spark, sizes):
    rng = random.Random(1)

    def random_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    items = [(n, random_text(3, 12)) for n in range(14)] + [
        (None, random_text(5, 5)),
        (20, None),
        (21, "?!"),
    ]
    items += [items[0], (3, random_text(6, 6))]
    texts = [random_text(0, 60) for _ in range(60)] + [None, "", "a " * 50]
    benchmark = table(spark, items, ITEM_SCHEMA)
    rows = with_contamination(
        documents(spark, enumerate(texts)), benchmark, 4, **sizes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = {
            span.first_word + n for span in row.spans for n in range(span.n_words)
        }
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.longest_match,
            hit_positions,
        )
        assert actual == reference_search(texts[row.doc_id], items, 4)


def test_finds_match_at_end_of_long_document(spark):
    item = generate_text("item", 30).split()
    text = f"{generate_text(1, 500_000, 'bb')} {' '.join(item[5:22]).upper()}."
    benchmark = table(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    row = (
        with_contamination(documents(spark, [(1, text)]), benchmark)
        .drop("text")
        .first()
    )
    assert (row.spans, row.longest_match) == ([(500_000, 17, "7")], 17)


def test_long_match_is_not_rescanned_from_each_word(monkeypatch):
    search_counts = []
    original_narrow = SuffixArray.narrow

    def narrow_spy(self, low, *args):
        search_counts.append(len(low))
        return original_narrow(self, low, *args)

    monkeypatch.setattr(SuffixArray, "narrow", narrow_spy)
    words = generate_text("book", 2000).split()
    items = _Items.of(
        pa.table({"item_id": ["1"], "text": [" ".join(words)]}), window=10
    )
    matches = _Shard(pa.array([" ".join(words), " ".join(words[500:900])])).search(
        items
    )
    assert matches.field("longest_match").to_pylist() == [2000, 400]
    assert sum(search_counts) < 12 * len(words)


def test_remove_contaminated_preserves_clean_and_edge_case_rows(spark):
    item = generate_text("item", 18, "bb").split()
    partial_matches = [(1, " ".join(item[:9])), (2, " ".join(item[9:]))]
    contaminated = [(8, " ".join(item[:10]))] * 2
    docs = documents(
        spark,
        [*partial_matches, (3, None), (4, ""), (4, ""), (None, "clean"), *contaminated],
    )
    docs = docs.withColumnsRenamed(
        {"source": "spans", "n_chars": "longest_match", "lang": "doc"}
    )
    benchmark = table(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    clean_df = remove_contaminated(docs, benchmark)
    assert (
        count_shuffles(get_physical_plan(clean_df)),
        get_physical_plan(clean_df).count("ArrowEvalPython"),
    ) == (0, 1)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 8")
    )
    annotated_df = with_contamination(docs, benchmark)
    assert (
        collect_sorted_rows(
            annotated_df.filter("n_hit > 0").select("doc_id", "longest_match")
        )
        == [(8, 10)] * 2
    )


def test_empty_inputs(spark):
    docs = documents(spark, [(1, "one two")])
    benchmark = table(spark, [(1, "one")], ITEM_SCHEMA)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 1
    assert with_contamination(docs.limit(0), benchmark).isEmpty()
