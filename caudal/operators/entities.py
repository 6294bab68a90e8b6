"""Provider entity resolution: provider codes that share a normalized identification
number or a valid email belong to one legal entity.

The links form a graph between codes and tokens (``id:<type>:<number>``,
``email:<address>``). Each token links its codes with the smallest of them, so no step pairs
all codes of a token with each other, and the connected components of these links are the
entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.contacts import normalized_email, normalized_identification
from caudal.functions.text import strip_whitespace
from caudal.operators.cleaning import arrivals, drop_blank_rows
from caudal.operators.components import connected_components
from caudal.session import materialize
from caudal.spec import REGISTRY, SiteSpec


def provider_tokens(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Distinct (code, token) pairs, and (code, null) for codes without a token."""
    rows = arrivals(drop_blank_rows(raw, spec=spec))
    code = strip_whitespace("codigoprestador")
    ident = normalized_identification("numeroidentificacion")
    id_token = F.when(ident.isNotNull(), F.concat(F.lit("id:"), F.coalesce(F.upper(strip_whitespace("tipoid")), F.lit("")), F.lit(":"), ident))
    email = normalized_email("email_prestador")
    email_token = F.when(email.isNotNull(), F.concat(F.lit("email:"), email))
    pairs = rows.select(code.alias("code"), F.explode(F.array(id_token, email_token)).alias("token"))
    return pairs.filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()


def entity_labels(pairs: DataFrame) -> DataFrame:
    """Per code, the smallest code of its component, given (code, token) pairs."""
    pairs = materialize(pairs, "provider-tokens")
    links = pairs.filter(F.col("token").isNotNull())
    smallest = links.groupBy("token").agg(F.min("code").alias("b"))
    found = connected_components(links.join(smallest, "token").select(F.col("code").alias("a"), "b"))
    return pairs.select("code").distinct().join(found, F.col("code") == F.col("node"), "left").select(
        "code", F.coalesce("component", "code").alias("label"))


def provider_entities(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per provider code of ``raw``: its entity (smallest code) and the entity's size."""
    labels = materialize(entity_labels(provider_tokens(raw, spec)), "provider-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select(
        F.col("code").alias("codigoprestador"), F.col("label").alias("entity_id"), "entity_size"
    )
