"""Approximate data profiling with mergeable sketches, in a single pass and bounded memory."""

from pyspark.sql import DataFrame

from tallybook.functions import exprs
from tallybook.functions.times import format_month, seconds_between

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# Limits the relative rank error of quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the frequency error is below 0.03% of all mentions.
_COUNTERS = 10_000

_DISTINCT_METRICS = ("identities", "customers", "skus")


def monthly_sketches(deliveries: DataFrame) -> DataFrame:
    """Count valid deliveries and build HyperLogLog distinct-count sketches per landing month."""
    value_exprs = ("concat(source, ' ', event_id)", "customer_id", "named_sku")
    return (
        deliveries.selectExpr(
            "*", "posexplode(nvl(lines.sku, array(sku))) AS (index, named_sku)"
        )
        .groupBy(*exprs(f"{format_month('landed_on')} AS period"))
        .agg(
            *exprs(
                "count_if(index = 0) AS deliveries",
                *(
                    f"hll_sketch_agg({value}, {_HLL_LOG_REGISTERS}) AS {name}"
                    for name, value in zip(_DISTINCT_METRICS, value_exprs)
                ),
            )
        )
    )


def feed_profile(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `monthly_sketches`, per month and for a merged 'all' period."""
    merged = sketches.selectExpr(
        "'all' AS period",
        "nvl(sum(deliveries), 0) AS deliveries",
        *(f"hll_union_agg({name}) AS {name}" for name in _DISTINCT_METRICS),
    )
    # Union each sketch with itself so the estimate is reproducible regardless of input order.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in _DISTINCT_METRICS
    )
    return sketches.unionByName(merged).selectExpr("period", "deliveries", *estimates)


def arrival_lag(deliveries: DataFrame) -> DataFrame:
    """Estimate ingestion lag percentiles in seconds, per event type and source."""
    percentiles = (50, 95, 99)
    quantiles = ", ".join(str(percentile / 100) for percentile in percentiles)
    return (
        deliveries.selectExpr(
            "*", f"{seconds_between('occurred_at', 'ingested_at')} AS lag"
        )
        .groupBy("event_type", "source")
        .agg(
            *exprs(
                "count(*) AS deliveries",
                "max(lag) AS max_seconds",
                f"percentile_approx(lag, array({quantiles}), {_QUANTILE_ACCURACY}) AS lags",
            )
        )
        .selectExpr(
            "* EXCEPT (lags)",
            *(f"lags[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)),
        )
    )


def heavy_hitter_skus(mentions: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return SKUs estimated to have at least `min_share` of all mentions, with the exact `total`.

    At most 1 / `min_share` SKUs can qualify, so the sketch's top-k list includes them all.
    """
    top_k = min(_COUNTERS, 2 * round(1 / min_share))
    return (
        mentions.selectExpr(
            f"approx_top_k(sku, {top_k}, {_COUNTERS}) AS top", "count(*) AS total"
        )
        .selectExpr("inline(top) AS (sku, mentions)", "total")
        .filter(f"mentions >= {min_share} * total")
    )
