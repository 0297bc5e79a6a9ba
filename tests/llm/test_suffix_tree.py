import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bloomtide.llm import suffix_tree
from bloomtide.llm.packets import HashBuckets
from bloomtide.llm.reports import likelihood_report
from bloomtide.llm.suffix_tree import fit_suffix_tree, score_documents
from tests.llm.corpora import ascii_lower, make_documents, edge_case_rows, split_words
from tests.support import assert_rows, load


def reference_tokenize(content):
    return [*split_words(ascii_lower(content)), None]


class ReferenceSuffixTree:
    """In-memory reference model that scores tokens by recursive backoff from the longest retained suffix."""

    def __init__(self, contents, depth):
        self.followers = defaultdict(Counter)
        for content in contents:
            history = (None,)
            for token in reference_tokenize(content):
                for size in range(min(depth, len(history)) + 1):
                    self.followers[history[:size]][token] += 1
                history = (token, *history[:depth])
        self.total = {
            context: counts.total() for context, counts in self.followers.items()
        }
        frequent = [c for c, count in self.total.items() if c and count >= 5]
        self.listed = {
            c: {t: n for t, n in self.followers[c].items() if n >= 5} for c in frequent
        }
        significant = [
            c
            for c in frequent
            if self.listed[c] and self.gain(c) >= 2 * len(self.listed[c])
        ]
        self.retained = {
            context[:size]
            for context in [(), *significant]
            for size in range(depth + 1)
        }

    def p(self, token, context):
        if not context:
            return (self.followers[()][token] + 0.1) / (
                self.total[()] + 0.1 * (len(self.followers[()]) + 1)
            )
        token_counts = self.listed[context]
        if token in token_counts:
            return (token_counts[token] - 0.75) / self.total[context]
        backoff_mass, parent_mass = (
            1 - sum(self.p(t, c) for t in token_counts) for c in (context, context[:-1])
        )
        return backoff_mass / parent_mass * self.p(token, context[:-1])

    def gain(self, context):
        prob_pairs = [
            (self.p(t, context), self.p(t, context[:-1]))
            for t in [*self.followers[()], "never seen"]
        ]
        assert sum(p for p, _ in prob_pairs) == pytest.approx(1)
        return self.total[context] * sum(
            p * math.log(p / parent_p) for p, parent_p in prob_pairs
        )

    def score(self, content, depth):
        history, log_likelihood = (None,), 0.0
        for token in reference_tokenize(content):
            context = max(
                (
                    history[:size]
                    for size in range(depth + 1)
                    if history[:size] in self.retained
                ),
                key=len,
            )
            log_likelihood += math.log10(self.p(token, context))
            history = (token, *history[:depth])
        return log_likelihood


def generate_patterned_text(seed):
    """Generate random words mixed with phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = [
        "red of the rose",
        "white of the lily",
        "of",
        "the",
        *(f"w{i}" for i in range(12)),
    ]
    return " ".join(
        [*rng.choices(phrases, k=rng.randrange(40)), f"Rare{rng.randrange(200)}"]
    )


@pytest.mark.parametrize("resident_share", [1e-6, 0.01])
def test_scores_match_reference_model(spark, monkeypatch, resident_share):
    monkeypatch.setattr(suffix_tree, "_RESIDENT_SHARE", resident_share)
    training_rows = [(i, generate_patterned_text(i)) for i in range(300)] + [
        (1, None)
    ] * 6
    reference = ReferenceSuffixTree([content for _, content in training_rows], depth=3)
    tree = fit_suffix_tree(make_documents(spark, training_rows))
    assert Counter(row.depth for row in tree.contexts.collect()) == Counter(
        map(len, reference.retained)
    )
    assert ("the", "of", "red") in reference.retained and len(reference.retained) < len(
        reference.listed
    ) / 2

    rows = [
        *edge_case_rows(),
        *((i, generate_patterned_text(i)) for i in range(290, 330)),
    ]
    expected = []
    for doc_id, content in rows:
        in_vocab = [
            token in reference.followers[()] for token in reference_tokenize(content)
        ]
        expected.append(
            (
                doc_id,
                len(in_vocab),
                sum(in_vocab),
                reference.score(content, 0),
                reference.score(content, 3),
            )
        )
    assert_rows(
        score_documents(make_documents(spark, rows), tree).drop(
            "perplexity", "document"
        ),
        expected,
    )


@pytest.mark.parametrize("resident_share", [1e-6, 0.01])
def test_retains_context_at_min_count_in_large_corpus(
    spark, monkeypatch, resident_share
):
    monkeypatch.setattr(suffix_tree, "_RESIDENT_SHARE", resident_share)
    phrases = ["red of the rose", "white of the lily", "blue of the iris"]
    training_texts = [
        *[" ".join(["leaf", "stem"] * 500)] * 700,
        *phrases * 4,
        *phrases[:2],
    ]
    reference = ReferenceSuffixTree(training_texts, depth=3)
    assert ("the", "of", "red") in reference.retained and (
        "the",
        "of",
        "blue",
    ) not in reference.retained

    tree = fit_suffix_tree(make_documents(spark, list(enumerate(training_texts))))
    rows = list(enumerate([*phrases, "red of the lily", "leaf of the rose"]))
    expected = [(doc_id, reference.score(content, 3)) for doc_id, content in rows]
    assert_rows(
        score_documents(make_documents(spark, rows), tree).select("doc_id", "score"),
        expected,
    )


def test_prunes_infrequent_ngrams_before_shuffle(spark, monkeypatch):
    rng = random.Random(1)
    shuffle_counts = []
    original_send = HashBuckets.send
    contents = [
        " ".join(f"w{rng.randrange(1000)}" for _ in range(2000)) + " red of the rose"
        for _ in range(10)
    ]
    corpus_df = make_documents(spark, list(enumerate(contents))).coalesce(1)

    def counting_send(buckets, df, emit):
        packets_df = original_send(buckets, df, emit)
        if "text" in df.columns:
            shuffle_counts.append(
                packets_df.agg(F.sum(F.length("records"))).first()[0]
                // buckets.layout.itemsize
            )
        return packets_df

    monkeypatch.setattr(HashBuckets, "send", counting_send)
    scores_df = score_documents(corpus_df, fit_suffix_tree(corpus_df)).select(
        "doc_id", "score"
    )
    reference = ReferenceSuffixTree(contents, depth=3)
    assert_rows(
        scores_df,
        [
            (doc_id, reference.score(content, 3))
            for doc_id, content in enumerate(contents)
        ],
    )
    _, bigram_count, *later_pass_counts = shuffle_counts
    assert bigram_count > 19_000 and max(later_pass_counts) < 1000


def test_empty_corpus_produces_empty_model(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), tree).collect() == []
    assert score_documents(make_documents(spark, [(1, "a b")]), tree).first()[:5] == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    tokens_by_doc = {
        row["doc_id"]: reference_tokenize(row["text"])
        for row in load(sample_dir("sf0.01"), "documents")
    }
    held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )

    report = likelihood_report(spark, sample_dir("sf0.01")).collect()
    assert_rows([row[:6] for row in report], expected)
    assert sum(row.score - row.base_score for row in report if row.held_out) > 0
