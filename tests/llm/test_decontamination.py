import random
import re

from bloomtide.llm.decontamination import find_benchmark_leaks
from bloomtide.llm.reports import leak_report
from bloomtide.operators.joins import BROADCAST_LIMIT_SETTING
from bloomtide.session import scoped_settings
from tests.llm.corpora import make_documents, edge_case_rows, generate_words, text
from tests.support import assert_rows, load


def make_benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "clash") for item in items], "item_id long, text string, words string"
    )


def find_leaked_items(spark, rows, items):
    results = find_benchmark_leaks(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    assert all(row.contaminated == bool(row.leaks) for row in results)
    return [(row.doc_id, [leak.item_id for leak in row.leaks]) for row in results]


def test_detects_edited_copy_iff_containment_meets_threshold(spark):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # The benchmark items and their deliberately corrupted copies are synthetic.
    items = [(size, text(("item", size), size)) for size in range(15, 60)]
    rows = []
    expected = []
    for size, item in items:
        words = item.split()
        for i in range(size):
            head, tail = words[:i], words[i:]
            substitutions = [
                [*head, *["changed"] * count, *tail[count:]] for count in (1, 2, 3)
            ]
            for variant in (
                *substitutions,
                [*head, "added", *tail],
                head + tail[1:],
                tail + head,
            ):
                doc_id, containment = len(rows), len(
                    get_shingles(variant) & get_shingles(words)
                ) / len(get_shingles(words))
                rows.append(
                    (
                        doc_id,
                        " ".join(
                            [
                                *["before"] * (doc_id % 67),
                                *variant,
                                *["after"] * (doc_id % 5),
                            ]
                        ),
                    )
                )
                expected.append(
                    (
                        doc_id,
                        *((size, containment) if containment >= 0.75 else (None, None)),
                    )
                )
    assert {0.75, 1, None} < {containment for _, _, containment in expected}
    leaks_df = find_benchmark_leaks(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_rows(
        leaks_df.selectExpr("doc_id", "inline_outer(leaks)").drop("start_word"),
        expected,
    )


def test_detects_items_across_lengths_and_offsets(spark):
    items = [
        (size, text(("item", size), size))
        for size in (5, 6, 11, 12, 17, 23, 24, 40, 47, 48, 66, 200)
    ]
    rows = edge_case_rows()
    expected = [(doc_id, []) for doc_id, _ in edge_case_rows()]
    for size, item in items:
        for offset in range(17):
            variant = item.upper().replace(" ", "!\n") if offset % 2 else item
            rows.append(
                (
                    size * 100 + offset,
                    f"{text(('lead', size, offset), offset)} {variant} {text(offset, offset % 3)}",
                )
            )
            expected.append((size * 100 + offset, [size]))
    rows.append((None, f"{text('long', 30_000)} {items[3][1]} {items[7][1]}"))
    assert_rows(find_leaked_items(spark, rows, items), [*expected, (None, [12, 40])])


def test_detects_edited_copies_and_ignores_fragments_and_shared_templates(spark):
    items = [(i, text(("item", i), 30 + i)) for i in range(40)]
    edited_rows = []
    for i, item in items:
        words = item.split()
        words[i * 7 % len(words)] = "changed"
        edited_rows.append((i, " ".join([*generate_words(i, 50 + i), *words, "end"])))

    template = text("instructions", 40)
    items += [(100 + i, f"{template} {text(('question', i), 8)}") for i in range(30)]
    shuffled = random.Random(1).sample(items[0][1].split(), 30)
    clean_rows = [
        (-1, items[39][1][:200]),
        (-2, " ".join(shuffled)),
        (-3, f"{template} {text('own question', 8)}"),
    ]
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        leaks_by_doc = dict(
            find_leaked_items(
                spark, [*edited_rows, *clean_rows, (-4, items[-1][1])], items
            )
        )
    assert sum(leaks_by_doc[i] == [i] for i in range(40)) == 40
    assert [leaks_by_doc[doc_id] for doc_id in (-1, -2, -3, -4)] == [[], [], [], [129]]


def test_handles_edge_case_items_and_empty_inputs(spark):
    item = text("item", 20)
    null_id_item = text("unnamed", 20)
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (5, item),
        (4, item.upper()),
        (4, item),
        (None, null_id_item),
    ]
    rows = [(1, item), (2, null_id_item), (3, "too short"), (4, None)]
    assert_rows(
        find_leaked_items(spark, rows, items), [(1, [4]), (2, [None]), (3, []), (4, [])]
    )
    assert find_leaked_items(spark, rows[:1], []) == [(1, [])]
    assert find_leaked_items(spark, [], items) == []


def test_report_matches_substring_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = [
        (row["item_id"], normalize_text(row))
        for row in load(sample_dir("sf0.01"), "benchmark")
    ]
    documents = [
        (row["doc_id"], normalize_text(row))
        for row in load(sample_dir("sf0.01"), "documents")
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in content])
        for doc_id, content in documents
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        leak_report(spark, sample_dir("sf0.01")).select("doc_id", "leaks.item_id"),
        expected,
    )
