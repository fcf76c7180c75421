"""Replace personal data (PII) with surrogates consistently across a corpus.

All mentions of an entity get the same surrogate in every document. Distinct entities get distinct
surrogates, and no surrogate equals a detected entity. Only documents containing PII are
shuffled; the rest pass directly from the scan to the output.
"""

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    conv,
    inline,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
)

from tilth.llm.entities import mentions
from tilth.llm.surrogates import generate_surrogate, format_surrogate
from tilth.operators.lookups import join_salted
from tilth.workspace import Scratch, materialise

MAX_ATTEMPTS = 64
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def pseudonymise(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text``, and add ``n_entities`` and ``entities`` (the kind and span of each surrogate).

    Text without PII, including null and empty text, is unchanged. Rows are identified by position, so
    duplicate rows and rows with null ids are preserved. Other columns pass through, and empty input returns
    an empty result. Spans are character offsets into the rewritten text. ``docs`` is scanned twice.

    With the same secret ``key``, an entity gets the same surrogate across corpora unless there is a
    collision. The default key is a digest of all detected entities, which is deterministic but secret
    only if there are too many entities to guess.
    """
    rows = docs.drop("n_entities", "entities").select(
        struct("*").alias("row"), mentions("text").alias("mentions")
    )
    without_pii = rows.filter(size("mentions") == 0).select(
        "row", array().cast(SPANS_SCHEMA).alias("entities")
    )
    with_pii = materialise(
        rows.filter(size("mentions") > 0).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    detected = with_pii.select("place", inline("mentions"))
    mapped = join_salted(
        detected,
        assign_surrogates(detected.select("kind", "value"), key),
        ["kind", "value"],
        "place",
    )
    edits = mapped.groupBy("place").agg(
        sort_array(collect_list(struct("start", "end", "kind", "surrogate"))).alias(
            "edits"
        )
    )
    rewrite_udf = arrow_udf(
        _apply_edits, f"struct<text: string, entities: {SPANS_SCHEMA}>"
    )
    rewritten = with_pii.join(edits.hint("merge"), "place").withColumn(
        "new", rewrite_udf("row.text", "edits")
    )
    pseudonymised = rewritten.select(
        col("row").withField("text", col("new.text")).alias("row"), "new.entities"
    )
    return without_pii.unionByName(pseudonymised).select(
        "row.*", size("entities").alias("n_entities"), "entities"
    )


def assign_surrogates(entities: DataFrame, key: bytes | None = None) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Treat the result as sensitive: it can be used to reverse the pseudonymisation.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it collides with
    a real entity, an assigned surrogate, or the candidate of an entity that sorts earlier. Entities with
    rejected candidates are retried. Raises RuntimeError if any remain after ``MAX_ATTEMPTS``, as happens
    when a format has no unused values left.
    """
    with Scratch(entities.sparkSession) as scratch:
        pending = scratch.store(entities.select("kind", "value").distinct())
        key = _fingerprint_entities(pending) if key is None else key
        reserved, accepted = pending.select(col("value").alias("surrogate")), []
        for attempt in range(MAX_ATTEMPTS):
            candidates = _with_candidate_surrogates(pending, key, attempt).join(
                reserved, "surrogate", "left_anti"
            )
            deduplicated = candidates.groupBy("surrogate").agg(
                F.min(struct("kind", "value")).alias("entity")
            )
            accepted.append(scratch.store(deduplicated.select("entity.*", "surrogate")))
            pending = scratch.store(
                pending.join(accepted[-1], ["kind", "value"], "left_anti")
            )
            if pending.isEmpty():
                return materialise(reduce(DataFrame.unionByName, accepted))
            reserved = reserved.union(accepted[-1].select("surrogate"))
        raise RuntimeError(
            f"{pending.count()} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
        )


def _fingerprint_entities(entities: DataFrame) -> bytes:
    digest = sha2(concat_ws("\n", "kind", "value"), 256)
    xor_aggs = (
        bit_xor(conv(digest.substr(start, 15), 16, 10).cast("long"))
        for start in range(1, 60, 15)
    )
    return hashlib.sha256(
        repr(tuple(entities.agg(*xor_aggs).first())).encode()
    ).digest()


def _with_candidate_surrogates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                generate_surrogate(key, *entity, attempt)
                for entity in zip(kinds.to_pylist(), values.to_pylist())
            ],
            pa.string(),
        )

    return entities.withColumn(
        "surrogate",
        arrow_udf(generate_candidates, "string").asNondeterministic()("kind", "value"),
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rewritten = []
    for text, text_edits in zip(texts.to_pylist(), edits.to_pylist()):
        parts, spans, cursor, shift = [], [], 0, 0
        for edit in text_edits:
            start, end = edit["start"], edit["end"]
            replacement = format_surrogate(
                text[start:end], edit["kind"], edit["surrogate"]
            )
            parts += [text[cursor:start], replacement]
            spans.append(
                (edit["kind"], start + shift, start + shift + len(replacement))
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        rewritten.append(("".join(parts) + text[cursor:], spans))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(
        rewritten, pa.struct({"text": pa.string(), "entities": pa.list_(span_type)})
    )
