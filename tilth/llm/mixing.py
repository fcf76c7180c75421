"""Sample a corpus to match target source, language and topic shares by raking (Deming and Stephan, 1940).

Token counts are aggregated per cell, i.e. per combination of source, language and topic. Iterative
proportional fitting then finds one factor for each source, language and topic such that sampling each
cell at the product of its factors meets all targets simultaneously. Sampling rates are capped, so this
is the truncated variant (Deville and Särndal, 1992).
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tilth.llm.arrays import map_texts, offsets_to_row_indices
from tilth.llm.tokenising import SLICE_BYTES, Vocabulary, WordEncoder
from tilth.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words
from tilth.workspace import materialise

LOG = logging.getLogger(__name__)
OTHER = "(other)"
GENERAL_TOPIC = "general"
MAX_CELLS = 1_000_000
# Keywords used to infer topics when a corpus has no topic labels.
TOPIC_KEYWORDS = {
    "legal": "license licence licensed copyright rights contract liability court statute plaintiff",
    "software": "token function import compiler server database api python javascript repository",
    "science": "theorem experiment hypothesis molecule protein quantum equation species",
    "health": "patient disease treatment symptoms diagnosis clinical vaccine therapy",
    "business": "market revenue investors profit shares inflation customers earnings",
}


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling targets: each category's share of corpus tokens, raised to ``exponent`` and renormalised.

    Each target is capped at ``max_boost`` times the category's original share. Categories with less than
    ``min_share`` of the tokens are pooled into one target, which bounds the number of targets.
    """

    exponent: float = 0.7
    max_boost: float = 1.5
    min_share: float = 0.002


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with target ``shares`` per dimension and sampling ``rates`` per cell.

    ``misfit`` is the maximum absolute error across all targets, as a fraction of the token budget.
    """

    shares: dict[str, dict[str, float]]
    rates: DataFrame
    misfit: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each row's sampling ``rate`` and sampled number of ``copies``, whose expected value is that rate.

        The random value depends only on ``doc_id`` and ``seed``, so it is the same across task retries and
        for rows with the same id. Rows in cells not seen during fitting get rate 0. Other columns pass through.
        """
        df = docs.drop("rate", "copies")
        rates = broadcast(self.rates)
        joined = df.join(
            rates, _cell_key(df, self.shares) == rates["cell"], "left"
        ).drop(rates["cell"])
        rate = coalesce("rate", lit(0.0))
        uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
        copies = floor(rate) + (uniform < rate % 1).cast("int")
        return joined.withColumns({"rate": rate, "copies": copies.cast("int")})

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows, each repeated once per sampled copy."""
        sampled = self.draw(
            docs.select("doc_id", *self.shares, struct("*").alias("whole_row")), seed
        )
        return sampled.select(inline(array_repeat("whole_row", "copies")))


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float] | Tempered],
    token_count_col: str = "n_tokens",
    budget: float = 0.5,
    max_rate: float = 1.0,
) -> Mixture:
    """Fit sampling rates that keep a ``budget`` fraction of all tokens and meet the targets for each column.

    A column's target is either ``Tempered`` or a mapping of categories to weights. Nulls and categories
    without a weight map to ``OTHER``, which is excluded unless it has a weight itself. The weight of a
    category with no tokens is redistributed among the rest. Null and negative token counts are treated
    as 0. ``max_rate`` caps the expected number of copies of a document. If the targets are infeasible,
    a warning is logged and the last iteration is returned with its ``misfit``. Duplicate rows are counted
    separately. An empty table, or one with no tokens, is sampled at the rate ``budget``.
    """
    token_sum = F.sum(greatest(col(token_count_col).cast("long"), lit(0)))
    group_key = struct(*(col(name).cast("string").alias(name) for name in targets))
    token_counts = materialise(
        docs.groupBy(group_key.alias("values")).agg(token_sum.alias("tokens"))
    )
    total_tokens = token_counts.agg(F.sum("tokens")).first()[0] or 0
    weights = {
        name: (
            _compute_tempered_shares(token_counts, name, target, total_tokens)
            if isinstance(target, Tempered)
            else dict(target)
        )
        for name, target in targets.items()
    }
    cells = token_counts.groupBy(
        _cell_key(token_counts["values"], weights).alias("cell")
    ).agg(F.sum("tokens").alias("tokens"))
    cells = sorted(cells.limit(MAX_CELLS + 1).collect())
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the targets divide the corpus into more than {MAX_CELLS} cells; name fewer values"
        )
    cell_tokens = np.array([cell.tokens for cell in cells], np.float64)
    shares, margins = {}, []
    for axis, name in enumerate(targets):
        labels, category_indices = np.unique(
            np.array([cell.cell[axis] for cell in cells], object), return_inverse=True
        )
        target_shares = np.array(
            [weights[name].get(label, 0.0) for label in labels]
        ) * (np.bincount(category_indices, cell_tokens) > 0)
        target_shares = target_shares / (target_shares.sum() or 1.0)
        shares[name] = dict(zip(labels, target_shares.tolist()))
        margins.append((category_indices, target_shares * budget * total_tokens))
    rates, max_error = (
        rake(cell_tokens, margins, max_rate)
        if total_tokens
        else (np.full(len(cells), min(budget, max_rate)), 0.0)
    )
    misfit = max_error / (budget * total_tokens or 1.0)
    if misfit > 1e-4:
        LOG.warning(
            "the targets cannot all be met; the worst is missed by %.2f%% of the budget",
            100 * misfit,
        )
    rate_rows = [
        (cell.cell, rate) for cell, rate in zip(cells, rates.astype(float).tolist())
    ]
    return Mixture(
        shares,
        docs.sparkSession.createDataFrame(rate_rows, "cell array<string>, rate double"),
        misfit,
    )


def rake(
    cell_tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    max_rate: float,
    max_iterations: int = 500,
) -> tuple[np.ndarray, float]:
    """Run iterative proportional fitting; return each cell's sampling rate and the maximum marginal error in tokens.

    Each margin describes one dimension as a pair: each cell's category index, and each category's target token count.
    """
    factors, max_error = np.ones(len(cell_tokens)), math.inf

    def compute_marginals(category_indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            category_indices, cell_tokens * np.minimum(factors, max_rate)
        )

    for _ in range(max_iterations):
        for category_indices, target_tokens in margins:
            marginals = compute_marginals(category_indices)
            corrections = np.divide(
                target_tokens,
                marginals,
                out=np.zeros(len(marginals)),
                where=marginals > 0,
            )
            # Cap the factors to prevent overflow when a target is infeasible.
            factors = np.minimum(factors * corrections[category_indices], 1e30)
        max_error = max(
            np.abs(compute_marginals(category_indices) - target_tokens).max()
            for category_indices, target_tokens in margins
        )
        if max_error <= 1e-10 * cell_tokens.sum():
            break
    return np.minimum(factors, max_rate), float(max_error)


def with_token_count_and_topic(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    keywords: Mapping[str, str] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Add ``n_tokens`` and the ``topic`` with the most keyword matches in the text.

    Token counts match those used for packing, including the end-of-document token. Without a vocabulary,
    words are counted instead. Ties go to the first listed topic, and texts with no matches get ``GENERAL_TOPIC``.
    """
    topics = [GENERAL_TOPIC, *keywords]
    topic_words = Words.of(pa.array(["", *keywords.values()]))
    order = np.argsort(topic_words.hashes(), kind="stable")
    keyword_hashes = topic_words.hashes()[order]
    keyword_topics = offsets_to_row_indices(topic_words.offsets)[order]

    def annotate(encoder: WordEncoder | None, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
        hashes = words.hashes()
        is_keyword = np.isin(hashes, keyword_hashes)
        match_counts = np.zeros((len(texts), len(topics)), np.int64)
        np.add.at(
            match_counts,
            (
                offsets_to_row_indices(words.offsets)[is_keyword],
                keyword_topics[np.searchsorted(keyword_hashes, hashes[is_keyword])],
            ),
            1,
        )
        token_counts = np.diff(encoder.encode(texts)[1] if encoder else words.offsets)
        return pa.StructArray.from_arrays(
            [token_counts, pa.array(topics).take(match_counts.argmax(axis=1))],
            ["n_tokens", "topic"],
        )

    def make_annotator():
        return partial(annotate, vocabulary and WordEncoder(vocabulary))

    annotated = docs.withColumn(
        "topic",
        map_texts(
            "text", make_annotator, "struct<n_tokens: long, topic: string>", SLICE_BYTES
        ),
    )
    return annotated.withColumns(
        {"n_tokens": col("topic.n_tokens"), "topic": col("topic.topic")}
    )


def _cell_key(
    source: DataFrame | Column, weights: Mapping[str, Mapping[str, float]]
) -> Column:
    values = {name: source[name].cast("string") for name in weights}
    return array(
        *(
            when(value.isin(list(weights[name])), value).otherwise(OTHER)
            for name, value in values.items()
        )
    )


def _compute_tempered_shares(
    token_counts: DataFrame, dimension: str, target: Tempered, total_tokens: int
) -> dict[str, float]:
    by_category = token_counts.groupBy(
        token_counts["values"][dimension].alias("value")
    ).agg(F.sum("tokens").alias("tokens"))
    has_own_target = (col("value") != OTHER) & (
        col("tokens") >= max(1, target.min_share * total_tokens)
    )
    category_tokens = dict(sorted(by_category.filter(has_own_target).collect()))
    category_tokens[OTHER] = total_tokens - sum(category_tokens.values())
    shares = np.array(list(category_tokens.values())) / (total_tokens or 1)
    tempered = shares**target.exponent
    is_capped = shares == 0
    while True:
        remaining_share = 1 - target.max_boost * shares[is_capped].sum()
        weights = np.where(
            is_capped,
            target.max_boost * shares,
            tempered * remaining_share / (tempered[~is_capped].sum() or 1),
        )
        exceeds_cap = weights > target.max_boost * shares
        if not exceeds_cap.any():
            return dict(zip(category_tokens, weights.tolist()))
        is_capped |= exceeds_cap
