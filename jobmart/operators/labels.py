"""Display labels of seniority codes, and their reverse mapping for filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seniority code -> display label. Anything else is "Não identificado".
SENIORITY_LABELS = {5: "Lead", 4: "Sênior", 3: "Pleno", 2: "Júnior", 1: "Estágio"}
UNKNOWN_LABEL = "Não identificado"
# Display label -> code, as chosen in dashboard filters.
LABEL_CODES = {"Estágio": 1, "Júnior": 2, "Pleno": 3, "Sênior": 4, "Lead": 5, "Não identificado": 0}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def seniority_label(code: Column) -> Column:
    """The display label of a seniority code, with a default for unknown codes."""
    return F.coalesce(F.try_element_at(_literal_map(SENIORITY_LABELS), code.cast("int")), F.lit(UNKNOWN_LABEL))


def label_code(label: Column) -> Column:
    """The seniority code of a display label, or null for an unknown label."""
    return F.try_element_at(_literal_map(LABEL_CODES), label)
