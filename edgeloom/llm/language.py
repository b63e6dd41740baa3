"""Bayesian language identification from text, declared language and host.

    P(language | all) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood dominates for long texts; the other two factors disambiguate short and mixed
ones. Both are estimated from the text likelihoods of all rows. A host's prior is the language
distribution of its other rows, smoothed hierarchically: host towards domain, domain towards
top-level suffix (such as ``de``), and suffix towards the whole corpus.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join
from edgeloom.llm.documents import map_texts, text_or_empty
from edgeloom.llm.language_model import UNDETERMINED, LanguageModel, parse_language_code
from edgeloom.plans.workspace import materialize

_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)"
_TAGS_AND_ENTITIES = r"<[^<>]*+>|&#?\w++;"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language["']?\s+content\s*=\s*["']?([\w-]+)""",
)
_URL_HOST = r"^\s*(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract ``(page_id, text, declared, host)`` from ``(page_id, url, html)``."""
    visible_html = F.regexp_replace("html", _HIDDEN_MARKUP, " ")
    visible_text = F.regexp_replace(visible_html, _TAGS_AND_ENTITIES, " ")
    lang_tags = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    ]
    return pages.select(
        "page_id",
        visible_text.alias("text"),
        F.coalesce(*lang_tags).alias("declared"),
        F.regexp_extract("url", _URL_HOST, 1).alias("host"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, declared, host)``, the last two from ``lang`` and ``source``."""
    return documents.selectExpr("doc_id", "text", "lang AS declared", "source AS host")


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return ``(*keys, language, confidence, accepted)`` for ``(*keys, text, declared, host)``.

    A row is accepted if its most likely language is a known one with a posterior of at least
    ``min_confidence``. ``smoothing`` is the pseudo-count, in rows, that each level of the prior
    gives its parent level. Ties are broken alphabetically.

    Text without letters, including null or empty text, is ``und`` with confidence 0. Null or
    unknown declarations are ignored, and rows with a null host share one prior. Each input row
    produces one output row, even with null or duplicate keys. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    num_languages = len(model.languages)
    languages_sql = f"array({', '.join(map(repr, model.languages))})"
    scored = materialize(_compute_text_likelihoods(df, model, keys)).withColumn(
        "declared",
        F.expr(
            f"CAST(nullif(array_position({languages_sql}, declared), 0) - 1 AS INT)"
        ),
    )
    host_stats = materialize(
        scored.groupBy("host").agg(
            F.expr(f"{_elementwise_sum_sql('share', num_languages)} AS host_mass"),
            F.expr("sum(share[declared]) AS true_claims"),
            F.expr("count(declared) FILTER (WHERE has_letters) AS claims"),
        )
    )
    corpus_mass, num_correct, num_declared = host_stats.selectExpr(
        _elementwise_sum_sql("host_mass", num_languages),
        "coalesce(sum(true_claims), 0)",
        "coalesce(sum(claims), 0)",
    ).first()
    corpus_prior = [
        (mass + 1) / (sum(corpus_mass) + num_languages) for mass in corpus_mass
    ]
    # Assume incorrect declarations are uniformly distributed over the other languages.
    declaration_odds = (
        (num_correct + 1) / (num_declared - num_correct + 1) * max(num_languages - 1, 1)
    )

    joint_sql = (
        f"transform({_dirichlet_mean_sql('host_mass', 'share', 'domain_prior', smoothing)},"
        f" (prior, i) -> prior * share[i] * if(declared <=> i, {declaration_odds!r}D, 1))"
    )
    with_priors = salted_join(
        scored, _compute_host_priors(host_stats, corpus_prior, smoothing), "host"
    )
    predictions = with_priors.selectExpr(
        "keys", "has_letters", f"{joint_sql} AS joint"
    ).selectExpr(
        "keys",
        f"if(has_letters, {languages_sql}[CAST(array_position(joint, array_max(joint)) - 1 AS INT)],"
        f" '{UNDETERMINED}') AS language",
        f"if(has_letters, array_max(joint) / {_array_sum_sql('joint')}, 0D) AS confidence",
    )
    accepted = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    return predictions.select(
        "keys.*", "language", "confidence", accepted.alias("accepted")
    )


def _compute_text_likelihoods(
    df: DataFrame, model: LanguageModel, keys: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``share``: likelihoods that sum to 1, or zeros if it has no letters."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        log_likelihoods, has_letters = model.log_likelihoods(batch["text"])
        probs = np.exp(log_likelihoods)
        probs *= (has_letters / probs.sum(axis=1))[:, None]
        bounds = np.arange(len(probs) + 1) * probs.shape[1]
        prob_lists = pa.ListArray.from_arrays(bounds, probs.ravel())
        scored = batch.drop_columns("text").append_column("share", prob_lists)
        return scored.append_column("has_letters", pa.array(has_letters))

    prepared = df.select(
        F.struct(*keys).alias("keys"),
        F.btrim(F.lower(text_or_empty("host")), F.lit(". ")).alias("host"),
        parse_language_code("declared").alias("declared"),
        text_or_empty("text").alias("text"),
    )
    schema = f"{prepared.drop('text').schema.toDDL()}, share ARRAY<DOUBLE>, has_letters BOOLEAN"
    return map_texts(prepared, score_batch, schema)


def _compute_host_priors(
    host_stats: DataFrame, corpus_prior: Sequence[float], smoothing: float
) -> DataFrame:
    """Return ``(host, host_mass, domain_prior)``. Each level excludes its child's own rows."""
    num_languages = len(corpus_prior)
    host_stats = host_stats.selectExpr(
        "host", "host_mass", "substring_index(host, '.', -2) AS domain"
    )
    domain_stats = materialize(
        host_stats.groupBy("domain")
        .agg(
            F.expr(f"{_elementwise_sum_sql('host_mass', num_languages)} AS domain_mass")
        )
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    suffix_stats = domain_stats.groupBy("suffix").agg(
        F.expr(f"{_elementwise_sum_sql('domain_mass', num_languages)} AS suffix_mass")
    )
    corpus_prior_sql = f"array({', '.join(f'{prob!r}D' for prob in corpus_prior)})"
    domain_stats = salted_join(domain_stats, suffix_stats, "suffix").withColumn(
        "suffix_prior",
        F.expr(
            _dirichlet_mean_sql(
                "suffix_mass", "domain_mass", corpus_prior_sql, smoothing
            )
        ),
    )
    domain_prior_sql = _dirichlet_mean_sql(
        "domain_mass", "host_mass", "suffix_prior", smoothing
    )
    joined = salted_join(host_stats, domain_stats, "domain")
    return joined.selectExpr("host", "host_mass", f"{domain_prior_sql} AS domain_prior")


def _dirichlet_mean_sql(mass: str, excluded: str, prior: str, smoothing: float) -> str:
    """Build SQL for the Dirichlet posterior mean given ``prior`` and counts ``mass - excluded``."""
    total_sql = f"({_array_sum_sql(mass)} - {_array_sum_sql(excluded)} + {smoothing})"
    prob_sql = f"(greatest(n - {excluded}[j], 0) + {smoothing} * {prior}[j]) / total"
    return f"transform(array({total_sql}), total -> transform({mass}, (n, j) -> {prob_sql}))[0]"


def _array_sum_sql(vector: str) -> str:
    return f"aggregate({vector}, 0D, (so_far, part) -> so_far + part)"


def _elementwise_sum_sql(column: str, length: int) -> str:
    return (
        f"array({', '.join(f'coalesce(sum({column}[{i}]), 0)' for i in range(length))})"
    )
