"""Replace PII and secrets with keyed surrogates, using only built-in DataFrame functions.

Mentions are detected with the patterns in ``pii_entities``. Each distinct entity gets a candidate
surrogate derived from an HMAC of its identity. A candidate that collides with a real entity in the
corpus or with another entity's surrogate is rejected and regenerated. Distinct entities therefore
stay distinct, and all mentions of an entity are replaced consistently.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import prevent_inlining
from gridcast.llm.frames import named, salted_lookup, materialize, materialize_and_count
from gridcast.llm.pii_entities import (
    ENTITY_TYPES,
    WORD_END,
    WORD_START,
    dispatch_by_entity_type,
    is_given_name,
    detect_entity_type,
    extract_name_words,
)

_ENTITY_KEYS = ["kind", "identity"]

# The first pass generates one candidate per entity; later passes generate several per unassigned one.
_CANDIDATES_PER_PASS = 16
_FORMAT_PRESERVING_PASSES = 3
_MAX_PASSES = 20


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Pseudonymize the texts and add ``surrogates``: each replacement's ``kind`` and new ``value``.

    Replaces email, street, IP and MAC addresses, phone and social security numbers, card numbers
    and IBANs with valid check digits, API keys, assigned secrets, and personal names. A name is
    detected by a title or a listed given name; its words are then replaced throughout that text.
    Surrogates preserve case, separators, script, check digits and the gender of a name. Listed given
    names are permuted among themselves. The result is deterministic for a given corpus and ``key``.

    Null texts and texts without mentions are returned unchanged, with no surrogates. Texts are not
    truncated. Duplicate rows get identical results, and empty input produces empty output. Other
    columns, including ids and null values, pass through unless they are named ``surrogates``.
    """
    rows = docs.select(
        named(text_col).cast("string").alias("text"), F.struct("*").alias("row")
    )
    matches = F.regexp_extract_all("text", _build_pii_pattern(F.col("text")), 0)
    rows = rows.withColumn("matches", prevent_inlining(F.coalesce(matches, F.array())))
    # Only rows with a match are materialized and shuffled. The rest come directly from the scan.
    matched = rows.filter(F.size("matches") > 0).drop("text")
    matched = materialize(
        matched.withColumn("serial", F.monotonically_increasing_id()), "affected"
    )
    matched = matched.withColumn("text", F.col("row")[text_col].cast("string"))
    matched = matched.withColumn("digest", F.unhex(F.sha2("text", 256)))

    # Salt duplicate texts by their materialized serial numbers, which are stable across task retries.
    with_edits = salted_lookup(
        matched,
        materialize(_build_replacements(matched, key), "edits"),
        ["digest"],
        "serial",
    )
    segments = F.zip_with(
        F.split("text", _build_pii_pattern(F.col("text"))),
        "edits.value",
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    replacements = F.transform(
        F.filter("edits", lambda edit: edit.is_replaced),
        lambda edit: edit.dropFields("place", "is_replaced"),
    )
    rewritten = with_edits.select(F.array_join(segments, ""), "row", replacements)
    rewritten = rewritten.toDF("text", "row", "surrogates")
    unmatched = rows.filter(F.size("matches") == 0).select("text", "row", F.array())
    columns = (
        (
            F.col("text") if name.lower() == text_col.lower() else F.col("row")[name]
        ).alias(name)
        for name in docs.columns
        if name.lower() != "surrogates"
    )
    return rewritten.union(unmatched).select(*columns, "surrogates")


def _build_pii_pattern(text: Column) -> Column:
    """Build a per-row regex from the static PII patterns and the name words found in ``text``."""
    static_pattern = "|".join(
        f"{kind.context}(?:{kind.pattern})"
        for kind in ENTITY_TYPES
        if kind.name != "name"
    )
    alternatives = F.concat_ws("|", F.lit(static_pattern), extract_name_words(text))
    return F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))


def _build_replacements(matched: DataFrame, key: str) -> DataFrame:
    """Return the replacements for each text ``digest``, in match order."""
    mentions = materialize(_extract_mentions(matched), "mentions")
    surrogates = _assign_surrogates(
        mentions.select(*_ENTITY_KEYS).dropna().distinct(), key
    )
    formatted = dispatch_by_entity_type(
        F.col("kind"), lambda kind: kind.dress(F.col("surrogate"), F.col("mention"))
    )
    value = (
        F.when(F.isnull("surrogate"), F.col("mention"))
        .otherwise(formatted)
        .alias("value")
    )
    edit = F.struct(
        "place", "kind", value, F.isnotnull("surrogate").alias("is_replaced")
    )
    resolved = salted_lookup(mentions, surrogates, _ENTITY_KEYS, "digest")
    return resolved.groupBy("digest").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )


def _extract_mentions(matched: DataFrame) -> DataFrame:
    """Return each distinct text's matches with their indices. False positives have a null identity."""
    texts = matched.select("digest", "matches").distinct()
    mentions = texts.select("digest", F.posexplode("matches").alias("place", "mention"))
    classified = mentions.withColumn("kind", detect_entity_type(F.col("mention")))
    identity = dispatch_by_entity_type(
        F.col("kind"), lambda kind: kind.identity(F.col("mention"))
    )
    is_valid = dispatch_by_entity_type(
        F.col("kind"), lambda kind: kind.is_valid(F.col("identity"))
    )
    with_identity = classified.withColumn("identity", identity)
    return with_identity.withColumn("identity", F.when(is_valid, F.col("identity")))


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a unique ``surrogate``.

    Surrogates never collide with real entities, except for listed given names, which are permuted.
    """
    assignments = entities.withColumn("surrogate", F.lit(None).cast("string"))
    for pass_idx in range(_MAX_PASSES):
        used_value = F.explode(F.array_compact(F.array("identity", "surrogate")))
        reserved = assignments.select("kind", used_value.alias("drawn"))
        candidates = _generate_candidates(
            assignments.filter("surrogate IS NULL"), key, pass_idx
        )
        entity_is_given_name = is_given_name(F.col("kind"), F.col("identity"))
        candidate_is_given_name = is_given_name(F.col("kind"), F.col("drawn"))
        available = candidates.filter(~candidate_is_given_name).join(
            reserved, ["kind", "drawn"], "left_anti"
        )
        accepted = available.groupBy("kind", "drawn").agg(
            F.min("identity").alias("identity")
        )
        accepted = accepted.unionByName(candidates.filter(entity_is_given_name))
        lowest_hash_candidate = F.min_by("drawn", F.sha2("drawn", 256))
        selected = accepted.groupBy(*_ENTITY_KEYS).agg(
            lowest_hash_candidate.alias("drawn")
        )
        updated = assignments.join(selected, _ENTITY_KEYS, "left").select(
            *_ENTITY_KEYS, F.coalesce("surrogate", "drawn").alias("surrogate")
        )
        assignments, n_unassigned = materialize_and_count(
            updated, "surrogates", F.isnull("surrogate")
        )
        if not n_unassigned:
            return assignments
    raise RuntimeError(
        f"The formats of {n_unassigned} entities have no unused value left"
    )


def _generate_candidates(entities: DataFrame, key: str, pass_idx: int) -> DataFrame:
    """Generate each entity's candidate surrogates for one pass."""
    kind, identity = F.col("kind"), F.col("identity")
    last_attempt = pass_idx * _CANDIDATES_PER_PASS
    attempts = F.sequence(
        F.lit(max(0, last_attempt - _CANDIDATES_PER_PASS + 1)), F.lit(last_attempt)
    )

    def derive_seed(attempt: Column) -> Column:
        # Given names share a seed, so they shift by the same offset in their lists and never collide.
        entity_message = F.concat_ws(" ", kind, identity, attempt.cast("string"))
        return _hmac(
            key, F.when(is_given_name(kind, identity), kind).otherwise(entity_message)
        )

    seeded = entities.select(
        *_ENTITY_KEYS, F.explode(F.transform(attempts, derive_seed)).alias("seed")
    )
    extra_length = F.lit(max(0, pass_idx + 1 - _FORMAT_PRESERVING_PASSES))
    candidate = dispatch_by_entity_type(
        kind,
        lambda entity_type: entity_type.draw(identity, F.col("seed"), extra_length),
    )
    return seeded.select(*_ENTITY_KEYS, F.explode(F.array(candidate)).alias("drawn"))


def _hmac(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``, keyed with the SHA-256 of ``key``."""
    padded_key = sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
