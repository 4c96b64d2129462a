"""Column functions for categories, topic labels and model logits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslabel.functions.columns import as_column
from corpuslabel.functions.text import SPACE_U

# Category codes of each binary topic task. AI covers the machine learning,
# language, vision, multi-agent and robotics codes; cyber is separate.
TOPIC_CATEGORIES = {
    "ai": ("cs.AI", "cs.CL", "cs.CV", "cs.LG", "cs.MA", "cs.RO", "stat.ML"),
    "cv": ("cs.CV",),
    "nlp": ("cs.CL",),
    "ro": ("cs.RO",),
    "cyber": ("cs.CR",),
}

# Category code to label name for the multi-label task.
MULTI_LABEL_MAP = {
    "cs.AI": "AI",
    "cs.LG": "AI",
    "cs.MA": "AI",
    "stat.ML": "AI",
    "cs.CL": "NLP",
    "cs.CV": "CV",
    "cs.RO": "RO",
    "cs.CR": "Cyber",
}

# The five topic models, in output order, and the flag column each feeds.
MODELS = ("ai", "cyber", "nlp", "cv", "ro")
FLAG_OF_MODEL = {"ai": "ai", "cyber": "cyber", "nlp": "nlp", "cv": "cv", "ro": "robotics"}
FLAGS = ("ai", "cyber", "nlp", "cv", "robotics")
FLAG_COLUMNS = FLAGS + tuple(f"{f}_filtered" for f in FLAGS)


def parse_categories(col) -> Column:
    """Split on single spaces, strip each piece, drop empty pieces; order
    and repeats are kept. NULL stays NULL."""
    pieces = F.split(as_column(col), " ")
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, f"^{SPACE_U}+|{SPACE_U}+$", ""))
    return F.filter(stripped, lambda p: p != F.lit(""))


def primary_category(categories) -> Column:
    """First parsed category, NULL for an empty or NULL list."""
    return F.get(as_column(categories), 0)


def binary_label(categories, codes) -> Column:
    """1 if any parsed category is in ``codes``, else 0 (also for NULL)."""
    cats = as_column(categories)
    hit = F.arrays_overlap(cats, F.array(*[F.lit(c) for c in codes]))
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0).cast("int")


def mapped_labels(categories, mapping=None) -> Column:
    """Label names of the parsed categories in order, repeats kept, unmapped
    codes dropped; no categories (or NULL) gives an empty list."""
    mapping = MULTI_LABEL_MAP if mapping is None else mapping
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    names = F.transform(as_column(categories), lambda c: F.try_element_at(m, c))
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def first_label(labels, missing: str = "False") -> Column:
    """First label name, or ``missing`` when there is none."""
    return F.coalesce(F.get(as_column(labels), 0), F.lit(missing))


def logit_prediction(logits) -> Column:
    """Index of the larger of two logits; a tie gives class 0, a missing logit NULL."""
    lg = as_column(logits)
    return (F.get(lg, 1) > F.get(lg, 0)).cast("int")


def logit_probability(logits) -> Column:
    """Softmax probability of the predicted class, in double precision."""
    lg = as_column(logits)
    l0 = F.get(lg, 0).cast("double")
    l1 = F.get(lg, 1).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(l1 - l0)))


def logit_log_loss(logits, label) -> Column:
    """Cross-entropy of a two-logit row against a 0/1 label:
    log(exp(l0) + exp(l1)) minus the logit of the true class, computed stably."""
    lg = as_column(logits)
    l0 = F.get(lg, 0).cast("double")
    l1 = F.get(lg, 1).cast("double")
    hi = F.greatest(l0, l1)
    lse = hi + F.log(F.exp(l0 - hi) + F.exp(l1 - hi))
    return lse - F.when(as_column(label) == 1, l1).otherwise(l0)
