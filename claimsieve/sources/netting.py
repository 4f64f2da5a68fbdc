"""Net out payments against their reversals, since the detectors treat every line as paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import materialize, stage
from claimsieve.schemas import CLAIMS_SCHEMA, VISIT_KEY
from claimsieve.sources.store import publish_all

_NETTING_KEY = [*VISIT_KEY, "procedure_code", "size"]
_ORDER_COLUMNS = "billing_date", "prov_specialism", "billing_party"
_UNPAIRED_DEFAULTS = {
    "status": "if(paid_amt < 0, 'repayment', 'standing')",
    "partner_billing_date": "date(NULL)",
}


def net_reversals(claims: DataFrame, output: str) -> DataFrame:
    """Publish unpaired lines as ``claims`` and matched pairs as ``paired``; return all lines.

    Lines are grouped by visit, procedure code and absolute amount, and ordered by billing date,
    specialism and party. Within a group, the nth negative line pairs with the nth positive line.
    They get the ``status`` ``reversal`` and ``cancelled`` respectively, each with its
    ``partner_billing_date``. Unpaired negative lines are ``repayment``, and the rest ``standing``.

    Only groups with a negative line are sorted, and no group has to fit in a single task.
    """
    lines = claims.select(*CLAIMS_SCHEMA, F.abs("paid_amt").alias("size"))
    reversal_keys = stage(
        lines.where("paid_amt < 0").select(_NETTING_KEY).dropna().distinct()
    )
    candidates = lookup_join(
        lines, reversal_keys, _NETTING_KEY, "left_semi"
    ).withColumns(
        {
            "is_negative": F.col("paid_amt") < 0,
            "row_no": F.monotonically_increasing_id(),
        }
    )
    sort_order = [*map(F.asc_nulls_last, _ORDER_COLUMNS), "row_no"]
    pair_window = Window.partitionBy(*_NETTING_KEY, "rank").orderBy("is_negative")
    date_struct = F.struct("billing_date")
    with_partner = materialize(
        rank_rows(stage(candidates), sort_order, [*_NETTING_KEY, "is_negative"]).select(
            *CLAIMS_SCHEMA,
            F.coalesce(
                F.lag(date_struct).over(pair_window),
                F.lead(date_struct).over(pair_window),
            ).alias("partner"),
        )
    )
    unaffected = lookup_join(lines, reversal_keys, _NETTING_KEY, "left_anti").select(
        *CLAIMS_SCHEMA
    )
    published = publish_all(
        output,
        claims=unaffected.union(with_partner.where("partner IS NULL").drop("partner")),
        paired=with_partner.where("partner IS NOT NULL").selectExpr(
            *CLAIMS_SCHEMA,
            "if(paid_amt < 0, 'reversal', 'cancelled') AS status",
            "partner.billing_date AS partner_billing_date",
        ),
    )
    default_cols = {name: F.expr(expr) for name, expr in _UNPAIRED_DEFAULTS.items()}
    return published["claims"].withColumns(default_cols).union(published["paired"])
