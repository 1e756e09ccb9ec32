"""Alias dictionary and country-entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_label, null_tokens_to_null

# A dictionary larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_LABELS = 200_000


def _code(c: Column) -> Column:
    upper = F.upper(c)
    return F.when(upper != "", upper)


def alias_claims(aliases: DataFrame) -> DataFrame:
    """Every label an entity claims, with its claim order.

    An entity claims its canonical name, each alias in list order, then its
    upper-cased alpha-2 and alpha-3 codes; empty or NULL codes claim nothing.
    Output: ``position, claim, label, canonical, iso_alpha2, iso_alpha3``.
    """
    a2, a3 = _code(F.col("iso_alpha2")), _code(F.col("iso_alpha3"))
    texts = F.concat(
        F.array(F.col("canonical")),
        F.coalesce(F.col("aliases"), F.array().cast("array<string>")),
        F.filter(F.array(a2, a3), lambda x: x.isNotNull()),
    )
    return aliases.select(
        "position",
        "canonical",
        a2.alias("iso_alpha2"),
        a3.alias("iso_alpha3"),
        F.posexplode(texts).alias("claim", "text"),
    ).select(
        "position",
        "claim",
        normalize_label(F.col("text")).alias("label"),
        "canonical",
        "iso_alpha2",
        "iso_alpha3",
    )


def alias_dictionary(aliases: DataFrame) -> DataFrame:
    """Lookup from normalized label to the entity of its first claim.

    The first claim is the one with the lowest entity position, then the lowest
    claim order; later claims of a taken label are ignored.
    Output: ``label, canonical, iso_alpha2, iso_alpha3, position``.
    """
    claims = alias_claims(aliases)
    first = F.min(F.struct("position", "claim", "canonical", "iso_alpha2", "iso_alpha3")).alias("w")
    return claims.groupBy("label").agg(first).select(
        "label",
        F.col("w.canonical").alias("canonical"),
        F.col("w.iso_alpha2").alias("iso_alpha2"),
        F.col("w.iso_alpha3").alias("iso_alpha3"),
        F.col("w.position").alias("position"),
    )


def alias_collisions(aliases: DataFrame) -> DataFrame:
    """Labels claimed by two or more entities: the winner and the losers in position order."""
    claims = alias_claims(aliases).groupBy("label", "position").agg(F.first("canonical").alias("canonical"))
    grouped = claims.groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("position", "canonical"))).alias("entities")
    )
    return grouped.filter(F.size("entities") > 1).select(
        "label",
        F.col("entities")[0]["canonical"].alias("winner"),
        F.transform(F.slice("entities", 2, F.size("entities")), lambda e: e["canonical"]).alias("losers"),
    )


def lookup_side(dictionary: DataFrame) -> DataFrame:
    """The dictionary prepared as the small side of the label join, broadcast when its size is checked."""
    side = dictionary.select(
        F.col("label").alias("_label"),
        F.col("canonical").alias("_canonical"),
        F.col("iso_alpha2").alias("_iso_alpha2"),
        F.col("iso_alpha3").alias("_iso_alpha3"),
        F.col("position").alias("_entity"),
    )
    if side.limit(MAX_BROADCAST_LABELS + 1).count() <= MAX_BROADCAST_LABELS:
        return F.broadcast(side)
    return side


def resolve_column(df: DataFrame, raw: str, dictionary: DataFrame, null_tokens=None) -> DataFrame:
    """Add resolution columns for the raw label column ``raw``.

    Adds ``country_name, iso_alpha2, iso_alpha3, entity, resolved, changed``.
    A NULL or null-token label gives ``''`` with NULL codes; a miss keeps the
    upper-cased normalized label. ``changed`` is true when the label resolved
    and its raw text differs from the canonical name. ``dictionary`` is either
    the alias dictionary or its prepared ``lookup_side``.
    """
    from ..config import NULL_TOKENS

    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    cell = null_tokens_to_null(F.col(raw).cast("string"), tokens)
    keyed = df.withColumn("_cell", cell).withColumn("_label", normalize_label(F.col("_cell")))
    side = dictionary if "_label" in dictionary.columns else lookup_side(dictionary)
    joined = keyed.join(side, "_label", "left")
    hit = F.col("_canonical").isNotNull()
    name = F.when(F.col("_cell").isNull(), F.lit("")).when(hit, F.col("_canonical")).otherwise(F.upper("_label"))
    return joined.select(
        *[c for c in df.columns if c not in ("country_name", "iso_alpha2", "iso_alpha3")],
        name.alias("country_name"),
        F.col("_iso_alpha2").alias("iso_alpha2"),
        F.col("_iso_alpha3").alias("iso_alpha3"),
        F.col("_entity").alias("entity"),
        hit.alias("resolved"),
        (hit & (F.col(raw).cast("string") != F.col("_canonical"))).alias("changed"),
    )
