"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996), trained on a full corpus.

A context is the last few tokens. Each pass grows the tree by one level: every context that meets a minimum
count is a candidate, and is retained if its next-token distribution diverges enough from that of its parent,
the next shorter suffix. A token is scored by the longest retained suffix of its history.

The tree grows with the corpus, so it is stored in DataFrames keyed by a 64-bit hash of each n-gram. Only the
frequent n-grams are broadcast, and a minimum relative frequency bounds their number. This also keeps hot keys
out of the shuffle that looks up the remaining n-grams. Most long n-grams of a text are not in the model, so a
Bloom filter drops them before they are shuffled for counting or lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    estimate_word_count,
    add_row_keys,
)
from bloomtide.llm.key_filter import broadcast_bloom_filter, might_contain
from bloomtide.llm.packets import HashedRecords, HashBuckets, make_records
from bloomtide.llm.words import hash_words, mix64, split_words, iter_text_slices
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.session import materialize

# Tokens are 64-bit word hashes. This sentinel terminates every text and is also the context of its first word.
END_TOKEN = 0

# Key of the empty context. With zero or a word length here, ``END_TOKEN`` n-grams would collide with token keys.
ROOT_CONTEXT = -1

PSEUDO_COUNT = 0.1
DISCOUNT = 0.75

# Minimum relative frequency of a broadcast entry. At most a million entries per depth can reach it.
_RESIDENT_SHARE = 1e-6

_COUNT_DTYPE = np.dtype([("token", "i8"), ("context", "i8"), ("count", "i4")])

# A lookup record is a model entry (key, weight), a lookup request from a text (key, row), or a term of one of a
# text's totals (value, row). Mutually exclusive fields share a byte offset.
_LOOKUP_DTYPE = np.dtype(
    {
        "key": ("i8", 0),
        "value": ("f8", 0),
        "row": ("i8", 8),
        "weight": ("f8", 8),
        "role": ("u1", 16),
    }
)
(
    _ID_KEY,
    _TEXT_KEY,
    _TOKENS,
    _KNOWN,
    _WORD_WEIGHT,
    _CONTEXT_WEIGHT,
    _RARE_WORD,
    _RARE_PAIR,
    _ENTRY,
) = range(9)
_SCORE_TOTALS_SCHEMA = "id_key bigint, text_key bigint, n_tokens bigint, n_known bigint, word_weight double, context_weight double"
_CONTEXTS_SCHEMA = "context bigint, parent bigint, depth int, backoff double"


class SuffixTree(NamedTuple):
    """A fitted model: the retained ``contexts`` (context, parent, depth, backoff) up to ``depth``, and their weights.

    The log10 probability of a token is a sum over the contexts from the root to the longest match. Each adds
    its back-off and, if it has an entry for the token, that token's weight. For the root these are
    ``root_backoff`` and the ``weights`` (length, key, count, weight) of length 0, which are keyed by token.
    Every other entry is an n-gram of ``length`` tokens. It stores the weight of its last token given the prefix
    plus its own back-off as the context of the next token, so a single lookup covers both.
    """

    contexts: DataFrame
    depth: int
    root_backoff: float
    weights: DataFrame
    train_tokens: int


def _hash_ngrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair to an n-gram key, which also identifies that n-gram as a context."""
    return mix64(contexts).view(np.int64) + tokens


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat token array with one leading ``END_TOKEN``, and the text index of each token."""
    words = split_words(pc.ascii_lower(texts))
    text_indices = np.repeat(
        np.arange(-1, len(texts)), np.concatenate([[1], words.counts + 1])
    )
    return (
        np.insert(hash_words(words).view(np.int64), words.bounds, END_TOKEN),
        text_indices,
    )


def _iter_contexts_by_depth(
    tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield a mask of positions with a full context in their own text, and the context keys."""
    has_context = np.arange(len(tokens)) > 0
    contexts = np.full(len(tokens), ROOT_CONTEXT, np.int64)
    yield has_context, contexts
    while True:
        contexts = np.roll(_hash_ngrams(contexts, tokens), 1)
        yield has_context, contexts
        has_context = np.roll(has_context & (tokens != END_TOKEN), 1)


def _aggregate_counts(
    contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, dict]:
    codes, keys = pd.factorize(_hash_ngrams(contexts, tokens))
    representatives = np.empty(len(keys), np.int64)
    representatives[codes] = np.arange(len(codes))
    totals = np.bincount(codes, counts).astype(np.int64)
    return keys, {
        "context": contexts[representatives],
        "token": tokens[representatives],
        "count": totals,
    }


def _emit_counts(
    depth: int, shorter: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[HashedRecords]:
    for batch in iter_text_slices(batches):
        tokens, _ = _tokenize(batch["text"])
        is_candidate, contexts = next(
            islice(_iter_contexts_by_depth(tokens), depth, None)
        )
        if shorter is not None:
            # An n-gram without its first token is the context of the next position.
            maybe_frequent = might_contain(shorter.value, contexts)
            is_candidate = is_candidate & maybe_frequent & np.roll(maybe_frequent, -1)
        keys, fields = _aggregate_counts(
            contexts[is_candidate], tokens[is_candidate], None
        )
        yield keys.view(np.uint64), make_records(_COUNT_DTYPE, len(keys), **fields)


def _count_ngrams(
    texts: DataFrame,
    depth: int,
    expected_records: int,
    min_count: int,
    shorter: Broadcast | None = None,
) -> DataFrame:
    """Count each token after each context of ``depth`` tokens, keeping counts of at least ``min_count``.

    An n-gram cannot be more frequent than its prefix or suffix. If ``shorter``, a Bloom filter of the frequent
    (n-1)-grams, is given, only n-grams whose prefix and suffix both pass it are shuffled for counting.
    """

    def merge_counts(records: np.ndarray) -> pa.Table:
        keys, fields = _aggregate_counts(
            records["context"], records["token"], records["count"]
        )
        return pa.table({"key": keys, **fields}).filter(fields["count"] >= min_count)

    buckets = HashBuckets.sized(texts.sparkSession, _COUNT_DTYPE, expected_records)
    packets = buckets.send(texts, partial(_emit_counts, depth, shorter))
    return materialize(
        buckets.reduce(
            packets,
            merge_counts,
            "key bigint, context bigint, token bigint, count bigint",
        )
    )


def _with_parent_probabilities(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add each token's probability ``p`` given its context, and ``parent_p`` given the parent context.

    ``shorter`` holds the (n-1)-grams, which include both an n-gram's context and its ``suffix`` (all but its first token).
    """
    nodes = shorter.selectExpr("key AS context", "suffix AS parent", "count AS total")
    parents = shorter.selectExpr(
        "context AS parent", "token", "key AS suffix", "p AS parent_p"
    )
    estimates = counts.join(nodes, "context").withColumn(
        "p", (F.col("count") - DISCOUNT) / F.col("total")
    )
    return materialize(estimates.join(parents, ["parent", "token"]))


def _prune_contexts(
    ngrams: DataFrame, children: DataFrame, depth: int, nats_per_token: float
) -> DataFrame:
    """Return one level's contexts that pass the divergence test or have retained ``children``, with log10 back-offs."""
    p, parent_p = F.col("p"), F.col("parent_p")
    backoff_mass = 1 - F.sum(p)
    parent_backoff_mass = 1 - F.sum(parent_p)
    divergence = F.sum(p * F.log(p / parent_p)) + backoff_mass * F.log(
        backoff_mass / parent_backoff_mass
    )
    candidates = ngrams.groupBy("context", "parent", "total").agg(
        (F.col("total") * divergence >= nats_per_token * F.count(F.lit(1))).alias(
            "passes"
        ),
        F.log10(backoff_mass / parent_backoff_mass).alias("backoff"),
    )
    suffixes = children.select(
        F.col("parent").alias("context"), F.lit(True).alias("is_suffix")
    ).distinct()
    retained = candidates.join(suffixes, "context", "left").where(
        F.col("passes") | F.col("is_suffix")
    )
    return materialize(
        retained.select("context", "parent", F.lit(depth).alias("depth"), "backoff")
    )


def _compute_ngram_weights(
    ngrams: DataFrame, length: int, contexts: DataFrame
) -> DataFrame:
    """Compute the weight, possibly zero, that each n-gram of ``length`` tokens adds to a text's base score."""
    own_backoffs = contexts.where(F.col("depth") == length).selectExpr(
        "context AS key", "backoff AS own_backoff"
    )
    ngrams = ngrams.join(own_backoffs, "key", "left")
    weight = F.zeroifnull("own_backoff")
    if length > 1:
        ngrams = ngrams.join(
            contexts.where(F.col("depth") == length - 1).select("context", "backoff"),
            "context",
            "left",
        )
        weight += F.zeroifnull(
            F.log10(F.col("p") / F.col("parent_p")) - F.col("backoff")
        )
    return ngrams.select(
        F.lit(length).alias("length"), "key", "count", weight.alias("weight")
    )


def fit_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    nats_per_token: float = 2.0,
) -> SuffixTree:
    """Fit a suffix tree on each full ``text``, tokenized as ASCII-lowercased words followed by an end token.

    Candidates are all contexts of up to ``max_depth`` tokens that occur at least ``min_count`` times, regardless of
    corpus size. The root predicts every token, seen or unseen, with additive smoothing of 0.1. A longer context uses
    discounted counts for tokens that followed it at least ``min_count`` times, and backs off to its parent for
    the remaining probability mass. It is retained if its count times its Kullback-Leibler divergence from
    its parent is at least ``nats_per_token`` for each token it has an entry for.

    Null texts are treated as empty, and rows are not deduplicated. With an empty corpus, every token has probability 1.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string"))
    unigrams = _count_ngrams(texts, 0, estimate_word_count(texts), min_count=1)
    train_tokens, vocabulary_size = unigrams.agg(
        F.zeroifnull(F.sum("count")), F.count(F.lit(1))
    ).first()
    smoothed_total = train_tokens + PSEUDO_COUNT * (vocabulary_size + 1)
    root_backoff = math.log10(PSEUDO_COUNT / smoothed_total)

    smoothed_p = (F.col("count") + PSEUDO_COUNT) / smoothed_total
    levels = [
        unigrams.withColumns({"suffix": F.col("context"), "p": smoothed_p}).where(
            F.col("count") >= min_count
        )
    ]
    for depth in range(1, max_depth + 1):
        counts = _count_ngrams(
            texts, depth, train_tokens, min_count, broadcast_bloom_filter(levels[-1])
        )
        if counts.isEmpty():
            break
        levels.append(_with_parent_probabilities(counts, levels[-1]))

    root = create_literal_df(
        spark, [(ROOT_CONTEXT, ROOT_CONTEXT, 0, root_backoff)], _CONTEXTS_SCHEMA
    )
    retained = [root.limit(0)]
    for depth in range(len(levels) - 1, 0, -1):
        retained.append(
            _prune_contexts(levels[depth], retained[-1], depth, nats_per_token)
        )
    contexts = union_all([root, *retained])

    word_weight = F.log10(F.col("count") / PSEUDO_COUNT + 1).alias("weight")
    weights = [
        unigrams.select(
            F.lit(0).alias("length"), F.col("token").alias("key"), "count", word_weight
        )
    ]
    weights += [
        _compute_ngram_weights(ngrams, length, contexts)
        for length, ngrams in enumerate(levels, 1)
    ]
    return SuffixTree(
        contexts,
        len(levels) - 1,
        root_backoff,
        materialize(union_all(weights)),
        train_tokens,
    )


def _emit_lookups(
    resident: Broadcast,
    stored: Broadcast,
    lengths: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[HashedRecords]:
    """Emit each text's partial sums and lookup requests for n-grams of the given ``lengths``.

    Weights in the ``resident`` broadcast are summed map-side. Other keys are requested if they pass the
    ``stored`` Bloom filter.
    """
    broadcast_keys = pd.Index(resident.value[0])
    broadcast_weights = resident.value[1]
    for batch in iter_text_slices(batches):
        (tokens, token_text_indices), row_ids = (
            _tokenize(batch["text"]),
            batch["row"].to_numpy(),
        )
        terms, requests = {_CONTEXT_WEIGHT: np.zeros(len(row_ids))}, []
        contexts_by_depth = islice(
            _iter_contexts_by_depth(tokens), max(lengths.start - 1, 0), None
        )
        for length in lengths:
            if length:
                has_context, contexts = next(contexts_by_depth)
                keys = _hash_ngrams(contexts, tokens)[has_context]
                text_indices = token_text_indices[has_context]
                entry_indices = broadcast_keys.get_indexer(keys)
                terms[_CONTEXT_WEIGHT] += np.bincount(
                    text_indices, broadcast_weights[entry_indices], len(row_ids)
                )
            else:
                keys = tokens[1:]
                text_indices = token_text_indices[1:]
                entry_indices = broadcast_keys.get_indexer(keys)
                terms[_TOKENS], terms[_KNOWN] = np.bincount(text_indices), np.bincount(
                    text_indices, entry_indices >= 0
                )
                terms[_WORD_WEIGHT] = np.bincount(
                    text_indices, broadcast_weights[entry_indices]
                )
            misses, role = np.flatnonzero(entry_indices < 0), (
                _RARE_PAIR if length else _RARE_WORD
            )
            misses = misses[might_contain(stored.value, keys[misses])]
            requests.append(
                make_records(
                    _LOOKUP_DTYPE,
                    len(misses),
                    key=keys[misses],
                    row=row_ids[text_indices[misses]],
                    role=role,
                )
            )

        row_records = [
            make_records(
                _LOOKUP_DTYPE, len(row_ids), value=values, row=row_ids, role=role
            )
            for role, values in terms.items()
        ]
        for role, name in zip((_ID_KEY, _TEXT_KEY), ROW_KEY, strict=True):
            row_records.append(
                make_records(
                    _LOOKUP_DTYPE,
                    len(row_ids),
                    key=batch[name].to_numpy(),
                    row=row_ids,
                    role=role,
                )
            )
        records = np.concatenate([*requests, *row_records], dtype=_LOOKUP_DTYPE)
        yield mix64(
            np.where(records["role"] < _RARE_WORD, records["row"], records["key"])
        ), records


def _emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[HashedRecords]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        yield mix64(keys), make_records(
            _LOOKUP_DTYPE,
            len(keys),
            key=keys,
            weight=batch["weight"].to_numpy(),
            role=_ENTRY,
        )


def _resolve_lookups(records: np.ndarray) -> HashedRecords:
    """Convert lookup requests that match a model entry into score terms, and pass existing terms through."""
    role = records["role"]
    entries = records.compress(role == _ENTRY)
    entries = entries.compress(~pd.Index(entries["key"]).duplicated())
    entry_indices = pd.Index(entries["key"]).get_indexer(records["key"].copy())
    is_matched = (entry_indices >= 0) & (role >= _RARE_WORD) & (role != _ENTRY)
    is_term = is_matched | (role < _RARE_WORD)
    terms = records.compress(is_term)
    terms["value"][is_matched[is_term]] = entries["weight"][entry_indices[is_matched]]
    return mix64(terms["row"]), terms


def _sum_score_terms(terms: np.ndarray) -> pa.Table:
    text_indices, row_ids = pd.factorize(terms["row"])
    bins = terms["role"].astype(np.int64) * len(row_ids) + text_indices
    counts, sums = (
        np.bincount(bins, weights, _ENTRY * len(row_ids)).reshape(_ENTRY, -1)
        for weights in (None, terms["value"])
    )
    keys = np.zeros_like(counts)
    keys.put(bins, terms["key"])
    return pa.table(
        {
            "id_key": keys[_ID_KEY],
            "text_key": keys[_TEXT_KEY],
            "n_tokens": sums[_TOKENS].astype(np.int64),
            "n_known": sums[_KNOWN].astype(np.int64) + counts[_RARE_WORD],
            "word_weight": sums[_WORD_WEIGHT] + sums[_RARE_WORD],
            "context_weight": sums[_CONTEXT_WEIGHT] + sums[_RARE_PAIR],
        }
    )


def _sum_weights(
    indexed_texts: DataFrame, tree: SuffixTree, lengths: range, n_words: int
) -> DataFrame:
    """Compute partial score totals per row key from the model entries of the given ``lengths``."""
    spark = indexed_texts.sparkSession
    weights = tree.weights.where(F.col("length").isin(*lengths))
    is_frequent = F.col("count") >= _RESIDENT_SHARE * tree.train_tokens
    frequent = weights.where(is_frequent).select("key", "weight").toArrow()
    frequent_broadcast = spark.sparkContext.broadcast(
        (frequent["key"].to_numpy(), np.append(frequent["weight"].to_numpy(), 0))
    )
    rare = weights.where(~is_frequent & (F.col("weight") != 0)).select("key", "weight")

    buckets = HashBuckets.sized(spark, _LOOKUP_DTYPE, n_words + rare.count())
    requests = buckets.send(
        indexed_texts,
        partial(
            _emit_lookups, frequent_broadcast, broadcast_bloom_filter(rare), lengths
        ),
    )
    lookups = requests.union(buckets.send(rare, _emit_entries))
    totals = materialize(
        buckets.reduce(
            buckets.forward(lookups, _resolve_lookups),
            _sum_score_terms,
            _SCORE_TOTALS_SCHEMA,
        )
    )
    return totals.dropDuplicates(ROW_KEY)


def score_documents(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each full text, using the longest matching context in ``tree`` for each token.

    Returns ``score``, the log10 probability of the text; ``base_score``, the same using only the root context;
    ``n_tokens``, including the end token; ``n_known``, the tokens seen in training; and per-token ``perplexity``.
    A null text is treated as empty and has only the end token. Scores depend only on the text, so ids may be
    null or duplicated.
    """
    keyed_documents = add_row_keys(documents)

    # Sort first so that a retried task assigns the same row id to each text.
    texts = keyed_documents.select(*ROW_KEY, "text").sortWithinPartitions(*ROW_KEY)
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    n_words = estimate_word_count(keyed_documents)

    # Most longer n-grams are rare. One pass per length limits each shuffle to about one record per word.
    passes = [
        range(2),
        *(range(length, length + 1) for length in range(2, tree.depth + 2)),
    ]
    subtotals = union_all(
        [_sum_weights(indexed_texts, tree, lengths, n_words) for lengths in passes]
    )
    totals = subtotals.groupBy(*ROW_KEY).agg(
        *(F.sum(name).alias(name) for name in subtotals.drop(*ROW_KEY).columns)
    )

    base_score = F.col("word_weight") + F.col("n_tokens") * tree.root_backoff
    score = base_score + F.col("context_weight")
    return join_on_row_key(keyed_documents, totals).select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
        "document",
    )
