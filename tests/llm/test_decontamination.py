import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import sort_nulls_first, generate_text
from tests.support.compare import executed_plan, rows
from tunemart.llm import jobs, qgram_filter
from tunemart.llm.decontamination import drop_contaminated, find_contamination
from tunemart.llm.qgram_filter import PassageIndex, MatchTolerance

LOOSE_TOLERANCE = MatchTolerance(
    window=30, stride=7, chars_per_edit=6, q=4, min_chars=12
)


def reference_normalize(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_substring_edit_distance(window, text):
    """Return the minimum edit distance from `window` to any substring of `text`, computing the full DP table."""
    code_points = np.array(list(map(ord, text)))
    columns = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, int)
    for char in window:
        cost = np.append(
            cost[0] + 1,
            np.minimum(cost[:-1] + (code_points != ord(char)), cost[1:] + 1),
        )
        cost = np.minimum.accumulate(cost - columns) + columns
    return cost.min()


def best_window_distance(item, text, tolerance):
    last_start = max(len(item) - tolerance.window, 0)
    windows = [
        item[start : start + tolerance.window]
        for start in {*range(0, last_start, tolerance.stride), last_start}
    ]
    edits = min(
        min_substring_edit_distance(window, reference_normalize(text))
        for window in windows
    )
    return edits if edits <= len(windows[0]) // tolerance.chars_per_edit else None


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", f"q{text[pos]}"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 40])
@pytest.mark.parametrize("tolerance", [MatchTolerance(), LOOSE_TOLERANCE])
def test_qgram_filter_matches_brute_force_alignment(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = [
        reference_normalize(generate_text(f"item {size}"))[:size].strip()
        for size in (25, 40, 64, 65, 130)
    ] + ["ab" * 40]
    leaks = [
        apply_random_edits(item, edits, rng)
        for item in items
        for edits in (0, 1, 2, 3, 5, 6, 8, 12, 20)
    ]
    texts = [
        f"{generate_text(leak, rng.choice([0, 9]))} {leak} {generate_text(1, rng.choice([0, 9]))}".strip()
        for leak in leaks
    ]
    # An item split in half across adjacent texts must not match as a whole.
    texts += [items[2][:32], items[2][32:], "", items[2][3:], items[2][:-3]]

    actual = {}
    index = PassageIndex(pa.array(items, pa.large_string()), tolerance)
    for text_idx, item_idx, _, _, edits in np.concatenate(
        list(index.search(pa.array(texts, pa.large_string())))
    ).tolist():
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    distances = {
        (t, i): best_window_distance(item, text, tolerance)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits is not None
    }
    assert 20 < len(actual) < len(texts)


@pytest.mark.parametrize("length", [58, 59, 64, 68])
def test_excerpt_detection_is_independent_of_offset_in_item(length):
    item = reference_normalize(generate_text("quoted item")).replace(" ", "")[:400]
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    index = PassageIndex(pa.array([item], pa.large_string()), MatchTolerance())
    actual = {
        text_idx
        for matches in index.search(pa.array(excerpts, pa.large_string()))
        for text_idx in matches[:, 0].tolist()
    }
    assert actual == set(range(len(excerpts)) if length >= 59 else [])


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_dir, documents
):
    items = [
        reference_normalize(text).strip()
        for (text,) in rows(jobs.read_table(spark, corpus_dir, "benchmark"), "text")
        if text
    ]
    texts = [(doc_id, reference_normalize(text)) for doc_id, text in documents]
    expected = sort_nulls_first(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        rows(jobs.benchmark_overlap(spark, corpus_dir), "doc_id", "contaminated")
        == expected
    )


@pytest.mark.parametrize("block_chars", [1_000_000, 3000])
def test_locates_partial_matches_of_long_items_regardless_of_block_size(
    spark, block_chars
):
    long_item = generate_text("long item", 800)
    short_item = generate_text("short item", 25)
    reformatted_item = short_item.upper().replace(" ", " -\n ")
    texts = [
        f"Écho … {reformatted_item} 🎵",
        f"{generate_text(1)} {long_item[950:1090]} {generate_text(2)}",
        generate_text(3),
        long_item + short_item,
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    benchmark_df = spark.createDataFrame(
        [(7, long_item), (None, short_item)], "item_id int, text string"
    )

    matches = dict(
        find_contamination(docs_df, benchmark_df, block_chars=block_chars).collect()
    )
    item_ids = [[match.item_id for match in matches[doc_id]] for doc_id in range(4)]
    assert item_ids == [[None], [7], [], [None, 7]]
    assert (
        reference_normalize(texts[0][matches[0][0].start : matches[0][0].end])
        == reference_normalize(short_item).strip()
    )
    assert rows(drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)) == [
        (2, texts[2])
    ]


def test_documents_are_not_shuffled(spark, odd_corpus):
    assert "Exchange" not in executed_plan(jobs.benchmark_overlap(spark, odd_corpus))


def test_rejects_tolerance_too_loose_for_qgram_lemma():
    with pytest.raises(ValueError, match="smaller q"):
        MatchTolerance(chars_per_edit=8)
