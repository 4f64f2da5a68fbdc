"""Streaming alerts that flag incoming claim lines ahead of the next batch detector run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.rules import LOSS_PER_FORBIDDEN_PAIR, LOSS_PER_PERIODIC_EXCESS
from claimsieve.features.lines import (
    MAX_PERIODIC_TREATMENTS,
    pair_visits,
    periodic_overruns,
)
from claimsieve.features.rollups import complete
from claimsieve.functions.codes import FORBIDDEN_PAIR
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.outliers import peer_limits
from claimsieve.operators.staging import stage
from claimsieve.schemas import CLAIMS_SCHEMA, VISIT_KEY, to_ddl
from claimsieve.sources.store import (
    AppendTable,
    get_latest_version_path,
    publish,
    read_published,
)
from claimsieve.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_upsert_stream,
    start,
)

_RATE_KEY = ["prov_specialism", "procedure_code"]


def monitor_forbidden_pairs(
    claims: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Append one alert per visit, in the micro-batch that completes its forbidden code pair.

    Stateful deduplication keeps only the first line per visit and code. A completed pair is
    therefore never updated again, so there is no need to check earlier alerts.
    """
    pair_lines = complete(claims, *VISIT_KEY).where(
        F.col("procedure_code").isin(*FORBIDDEN_PAIR)
    )
    distinct_codes = pair_lines.select(*VISIT_KEY, "procedure_code").dropDuplicates()
    violations = pair_visits(distinct_codes).withColumn(
        "monetary", F.lit(float(LOSS_PER_FORBIDDEN_PAIR))
    )
    alerts_table = AppendTable(
        claims.sparkSession, f"{output}/table", violations.schema
    )
    return StreamJob(
        start(violations, "update", alerts_table.add, output, trigger),
        alerts_table.read,
    )


def monitor_periodic_treatments(
    claims: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_treatments: int = MAX_PERIODIC_TREATMENTS,
) -> StreamJob:
    """Upsert one alert per provider and member that exceeds the periodic treatment limit.

    Late-arriving treatment dates update the existing alert.
    """
    loss = F.col("n_excess") * float(LOSS_PER_PERIODIC_EXCESS)
    alerts = (
        periodic_overruns(claims, max_treatments)
        .withColumn("monetary", loss)
        .drop("n_excess")
    )
    return start_upsert_stream(alerts, ["provider_id", "member_id"], output, trigger)


def initialize_rate_thresholds(
    paid_claims: DataFrame, tariff: DataFrame, output: str
) -> None:
    """Publish the upper IQR threshold per specialism and free-rate code, if not yet published."""
    path = f"{output}/limits"
    if get_latest_version_path(paid_claims.sparkSession, path) is None:
        free_rate_codes = tariff.where("list_price IS NULL")
        lines = lookup_join(
            complete(paid_claims, *_RATE_KEY),
            free_rate_codes,
            "procedure_code",
            "left_semi",
        )
        publish(
            peer_limits(lines, "paid_amt", _RATE_KEY, ["iqr"]).select(
                *_RATE_KEY, "upper_limit"
            ),
            path,
        )


def monitor_free_rates(
    claims: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Append an alert for each line paid above its ``initialize_rate_thresholds`` threshold."""
    spark = claims.sparkSession
    thresholds = stage(read_published(spark, f"{output}/limits"))
    alerts_table = AppendTable(
        spark, f"{output}/table", to_ddl({**CLAIMS_SCHEMA, "upper_limit": "double"})
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        outliers = lookup_join(batch_df, thresholds, _RATE_KEY).where(
            "paid_amt > upper_limit"
        )
        alerts_table.add(
            outliers.selectExpr(*CLAIMS_SCHEMA, "double(upper_limit) AS upper_limit"),
            batch_id,
        )

    return StreamJob(
        start(claims, "append", write_alerts, output, trigger), alerts_table.read
    )
