"""Tests comparing spaced-seed decontamination with brute-force window matching."""

import re
from itertools import combinations

import pytest

from gridgap.llm import queries
from gridgap.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
    apply_bloom_filter,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    sort_null_safe,
    prose,
)
from tests.support import create_df, to_sorted_rows

ITEM, SHORT_ITEM = prose(1, 40), prose(2, 9)


@pytest.fixture(scope="module")
def benchmark_items(spark):
    texts = [" ".join(ITEM), " ".join(SHORT_ITEM), "the same row", "", None]
    return create_df(
        spark, "item_id bigint, text string", [*enumerate(texts), (0, texts[0])]
    )


def replace_words(words, positions):
    return [
        f"other{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_matches_windows_with_up_to_two_substitutions_but_not_three(
    spark, benchmark_items, max_broadcast
):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, " ".join(["pad"] * 5 + replace_words(ITEM[10:23], positions) + ["pad"] * 5))
        for n, positions in enumerate(cases)
    ]
    overlaps = find_overlaps(
        documents(spark, rows), benchmark_items, max_broadcast=max_broadcast
    )
    assert to_sorted_rows(
        overlaps.selectExpr("doc_id", "item_id", "item_start - doc_start")
    ) == [(n, 0, 5) for n, positions in enumerate(cases) if len(positions) <= 2]


def test_locates_overlaps_and_evaluates_edge_case_rows_independently(
    spark, benchmark_items
):
    expected_overlaps = {
        (1, " ".join(prose(3, 9000) + replace_words(ITEM, [9, 15, 21, 27]))): (
            1,
            0,
            9000,
            40,
            4,
        ),
        (2, "!!\n".join(ITEM[27:]).upper()): (1, 0, 0, 13, 0),
        (-4, " ".join(SHORT_ITEM + ITEM[:20])): (2, 0, 9, 20, 0),
        (None, " ".join(SHORT_ITEM)): (1, 1, 0, 9, 0),
    }
    short_match_rows = [row for row in EDGE_CASE_ROWS if row[1] == "the same row twice"]
    clean_rows = [row for row in EDGE_CASE_ROWS if row not in short_match_rows]
    clean_rows += [
        (3, " ".join(replace_words(SHORT_ITEM, [8]))),
        (4, " ".join(ITEM[:12])),
    ]
    docs = documents(spark, [*expected_overlaps, *short_match_rows, *clean_rows])
    assert sort_null_safe(
        to_sorted_rows(build_contamination_report(docs, benchmark_items))
    ) == sort_null_safe(
        [(n, True, *overlap) for (n, _), overlap in expected_overlaps.items()]
        + [(-4, True, 1, 2, 0, 3, 0)] * 2
        + [(n, False, 0, *[None] * 4) for n, _ in clean_rows]
    )
    lenient_result = drop_contaminated(
        docs, benchmark_items, OverlapRule(min_item_tokens=8)
    )
    assert sort_null_safe(
        to_sorted_rows(lenient_result, "doc_id", "text")
    ) == sort_null_safe(short_match_rows + clean_rows)
    decontaminated = drop_contaminated(docs, benchmark_items)
    assert decontaminated.columns == docs.columns
    assert sort_null_safe(
        to_sorted_rows(decontaminated, "doc_id", "text")
    ) == sort_null_safe(clean_rows)


def test_verifies_long_document_with_alignment_at_every_token(spark):
    items = create_df(spark, "item_id bigint, text string", [(7, "0 " * 20)])
    assert to_sorted_rows(
        build_contamination_report(documents(spark, [(1, "0 " * 30_000)]), items)
    ) == [(1, True, 1, 7, 0, 20, 0)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds = spark.range(105_000).selectExpr("id", "xxhash64(id) AS seed")
    candidates = apply_bloom_filter(seeds, seeds.where("id < 5000"), n_words=1024)
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 1500


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))


def test_empty_inputs_have_no_overlaps(spark, benchmark_items):
    assert (
        build_contamination_report(documents(spark, []), benchmark_items).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS[:4]), benchmark_items.limit(0)
        ).count()
        == 4
    )


def test_sample_contamination_flags_match_brute_force(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 11]) for start in range(len(words) - 10)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_rows(sample_dir, "benchmark", "text")
        )
    )
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in rows
    ]
    assert (
        to_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_short_items_match_only_in_full_including_at_end_of_text(spark):
    words_by_size = {
        size: [f"w{size}x{pos}" for pos in range(size)] for size in range(1, 13)
    }
    items = create_df(
        spark,
        "item_id bigint, text string",
        [(size, " ".join(item)) for size, item in words_by_size.items()],
    )
    exact_matches = [
        (size, " ".join(["pad", *item])) for size, item in words_by_size.items()
    ]
    near_misses = [
        (-size, " ".join(replace_words(item, [size // 2]) + item[:-1]))
        for size, item in words_by_size.items()
    ]
    overlaps = find_overlaps(documents(spark, exact_matches + near_misses), items)
    assert to_sorted_rows(overlaps, "doc_id", "item_id", "doc_start", "n_tokens") == [
        (size, size, 1, size) for size in words_by_size
    ]


def test_scripts_without_spaces_are_compared_by_character(spark):
    chinese = "小明有五个苹果他吃了两个还剩下几个苹果"
    thai = "ประเทศไทยมีจังหวัดทั้งหมดกี่จังหวัด"
    items = create_df(spark, "item_id bigint, text string", [(1, chinese), (2, thai)])
    rows = [
        (1, f"café题目{chinese}答案"),
        (2, chinese.replace("五", "六")),
        (3, f"ถาม{thai}ครับ"),
        (4, chinese[:12]),
    ]
    overlaps = to_sorted_rows(
        find_overlaps(documents(spark, rows), items),
        "doc_id",
        "item_id",
        "doc_start",
        "n_substituted",
    )
    assert overlaps == [(1, 1, 3, 0), (2, 1, 0, 1), (3, 2, 3, 0)]
