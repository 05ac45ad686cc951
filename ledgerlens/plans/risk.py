"""Default risk of open loans, learned from the loans that already closed.

A loan's outcome has to be foreseen while it is still open.  So every closed loan
is described as it stood at regular moments of its life, ``SNAPSHOT_DAYS`` apart,
and each description is labelled with how the loan ended.  Open loans are
described as they stand "now" in ledger time (the newest successful pool call).

Features: instalments behind and ahead of the agreed terms, share of the principal
paid, age in days, and collateral per principal.  A loan without terms counts as
on time.

The model is a Spark ML logistic regression on standardised features, with
ridge regularisation because defaults are rare; fitting is distributed over
the snapshots and scoring is a per-row transform over the open loans.
When the closed loans hold only one class there is nothing to separate and
every open loan gets the observed default rate; with no closed loans at all
the probability is NULL.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import scale_amount
from ledgerlens.functions.words import word_value
from ledgerlens.plans import reports as R
from ledgerlens.plans.loans import loan_lifecycle
from ledgerlens.plans.outlook import ledger_now, mint_principal
from ledgerlens.plans.servicing import DAY_MICROS, agreed_terms
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
SNAPSHOT_DAYS = 10
# Instalments behind or ahead beyond this many say nothing more.
MOST_INSTALMENTS = 3.0
# Ridge penalty of the logistic regression on standardised features.
RIDGE = 0.01
FEATURES = ["instalments_behind", "instalments_ahead", "paid_share", "age_days", "collateral_per_principal"]


def _days(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(DAY_MICROS))


def loan_history(spark: SparkSession, source) -> DataFrame:
    """Per loan id and moment ``at``: status, label (1 defaulted, 0 repaid, NULL
    open) and the model features from what had been paid before that moment.

    Moments are numbered from 0, the opening, and lie ``SNAPSHOT_DAYS`` apart; the
    one marked ``is_last`` is the loan's close, or now for an open loan.  Payments
    are added up by the first moment after them before they meet the moments.
    """
    ledger = as_ledger(spark, source)
    life = loan_lifecycle(spark, ledger).select(
        "nft_id", "opened_at", F.col("collateral_btc").cast("double"), "status",
        F.least("early_repaid_at", "defaulted_at").alias("closed_at"),
    )
    last_at = F.coalesce("closed_at", ledger_now(ledger))
    loans = life.withColumn("last_at", last_at).withColumn(
        "last", F.greatest(F.ceil(_days(F.col("last_at"), F.col("opened_at")) / SNAPSHOT_DAYS), F.lit(1))
    )
    pays = R.pool_payments(ledger, whole_history=True).select(
        word_value("topic1").alias("nft_id"), "amount", F.col("block_time").alias("paid_at")
    )
    after = F.floor(_days(F.col("paid_at"), F.col("opened_at")) / SNAPSHOT_DAYS) + 1
    paid = (
        pays.join(loans.select("nft_id", "opened_at", "closed_at", "last"), "nft_id")
        .where(F.col("closed_at").isNull() | (F.col("paid_at") < F.col("closed_at")))
        .groupBy("nft_id", F.least(F.greatest(after, F.lit(0)), "last").alias("moment"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(DEC).alias("units"), F.max("paid_at").alias("paid_at"))
    )
    so_far = Window.partitionBy("nft_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = (
        loans.select("nft_id", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("moment"))
        .join(paid, ["nft_id", "moment"], "left")
        .select(
            "nft_id", "moment",
            F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("payments"),
            F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast(DEC).alias("paid_units"),
            F.max("paid_at").over(so_far).alias("last_paid_at"),
        )
    )
    described = history.join(loans, "nft_id").join(mint_principal(ledger), "nft_id", "left")
    late = F.lit(0.0)
    if ledger.terms is not None:
        described = described.join(agreed_terms(ledger), "nft_id", "left")
        due = F.least(F.floor(F.col("age_days") / F.col("interval_days")), "num_payments")
        late = F.coalesce(due - F.col("paid_units").cast("double") / F.col("instalment").cast("double"), late)
    is_last = F.col("moment") == F.col("last")
    at = F.when(is_last, F.col("last_at")).otherwise(
        F.timestamp_micros(F.unix_micros("opened_at") + F.col("moment") * F.lit(SNAPSHOT_DAYS * DAY_MICROS))
    )
    principal = F.col("principal_usdc")
    within = lambda c: F.greatest(F.least(c, F.lit(MOST_INSTALMENTS)), F.lit(0.0))
    per_principal = lambda c: F.when(principal > 0, c / principal).otherwise(0.0)
    sd = ledger.cfg.stable_decimals
    return (
        described.withColumn("at", at)
        .withColumn("age_days", F.greatest(_days(F.col("at"), F.col("opened_at")), F.lit(0.0)))
        .withColumn("principal_usdc", scale_amount("principal_units", sd))
        .withColumn("paid_usdc", scale_amount("paid_units", sd))
        .select(
            "nft_id", "status", F.when(F.col("status") == "defaulted", 1.0).when(F.col("status") == "repaid", 0.0).alias("label"),
            "opened_at", "at", is_last.alias("is_last"), "collateral_btc", "principal_usdc", "paid_usdc", "payments", "age_days",
            F.greatest(_days(F.col("at"), F.coalesce("last_paid_at", "opened_at")), F.lit(0.0)).alias("days_since_payment"),
            within(late).alias("instalments_behind"), within(-late).alias("instalments_ahead"),
            per_principal(F.col("paid_usdc")).alias("paid_share"),
            per_principal(F.coalesce("collateral_btc", F.lit(0.0)) * 1000.0).alias("collateral_per_principal"),
        )
    )


def fit_default_model(train: DataFrame) -> PipelineModel:
    """Standardise the feature columns and fit the ridge logistic regression
    on rows with a 0/1 ``label``; the model adds a ``probability`` vector."""
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=RIDGE, elasticNetParam=0.0,
                            standardization=False, maxIter=100)
    return Pipeline(stages=[assemble, scale, lr]).fit(train)


def loan_default_risk_scores(spark: SparkSession, source) -> DataFrame:
    """Per open loan: its features and the learned probability of default,
    highest risk first, with the size of the training set."""
    ledger = as_ledger(spark, source)
    history = loan_history(spark, ledger).cache()
    closed = history.where(F.col("label").isNotNull())
    stats = closed.where("is_last").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("k")).first()
    n, k = int(stats["n"]), int(stats["k"])
    open_loans = history.where(F.col("is_last") & (F.col("status") == "open"))
    if 0 < k < n:
        scored = fit_default_model(closed.where(~F.col("is_last"))).transform(open_loans).withColumn(
            "default_probability", vector_to_array("probability")[1]
        )
        method = "logistic_regression"
    else:
        rate = F.lit(k / n) if n else F.lit(None).cast("double")
        scored = open_loans.withColumn("default_probability", rate)
        method = "default_rate" if n else "untrained"
    return scored.select(
        "nft_id", "opened_at", "collateral_btc", "principal_usdc", "paid_usdc", "payments",
        F.round("age_days", 3).alias("age_days"),
        F.round("days_since_payment", 3).alias("days_since_payment"),
        "default_probability",
        F.lit(method).alias("method"),
        F.lit(n).cast("bigint").alias("trained_on_loans"),
        F.lit(k).cast("bigint").alias("trained_defaults"),
    ).orderBy(F.col("default_probability").desc_nulls_last(), "nft_id")


def ledger_before(ledger: Ledger, t) -> Ledger:
    """The ledger as it stood just before time ``t``: every chain table keeps
    only rows with ``block_time < t``, a filter the Parquet scans push down."""
    def keep(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.where(F.col("block_time") < F.lit(t).cast("timestamp"))

    return Ledger(
        txs=keep(ledger.txs), logs=keep(ledger.logs), tokens=keep(ledger.tokens), nfts=keep(ledger.nfts),
        terms=ledger.terms, registry=ledger.registry, unique_events=ledger.unique_events, config=ledger.cfg,
    )


def backtest_cutoff(spark: SparkSession, source, train_share: float = 0.5):
    """The moment by which ``train_share`` of all closed loans had closed (an
    approximate quantile of close times, fetched as one value), or None when
    no loan has closed."""
    ledger = as_ledger(spark, source)
    closed = loan_lifecycle(spark, ledger).select(F.least("early_repaid_at", "defaulted_at").alias("closed_at"))
    return closed.where(F.col("closed_at").isNotNull()).agg(
        F.timestamp_micros(F.percentile_approx(F.unix_micros("closed_at"), train_share, 10000)).alias("t")
    ).first()["t"]


def scored_as_of(spark: SparkSession, ledger: Ledger, t) -> DataFrame:
    """Loans open just before ``t``, scored by a model trained only on loans
    closed before ``t``, with how each loan ended on the whole ledger."""
    scores = loan_default_risk_scores(spark, ledger_before(ledger, t)).select(
        "nft_id", "default_probability", "method", "trained_on_loans", "trained_defaults"
    )
    ended = loan_lifecycle(spark, ledger).select("nft_id", F.col("status").alias("outcome"))
    return scores.join(ended, "nft_id", "left")


BACKTEST_SCHEMA = (
    "as_of timestamp, method string, trained_on_loans bigint, trained_defaults bigint, scored_loans bigint, "
    "held_out_loans bigint, held_out_defaults bigint, brier_score double, base_rate_brier_score double, auc double"
)


def loan_default_backtest(spark: SparkSession, source, train_share: float = 0.5) -> DataFrame:
    """How well the default-risk model ranks loans on history it never saw.

    The cut-off is the moment by which ``train_share`` of the closed loans
    had closed.  The model is trained on the ledger before the cut-off and
    scores the loans open at that moment; those that closed later (defaulted
    or repaid) are the held-out set.  One row: the cut-off, training and
    held-out sizes, the Brier score of the predictions beside that of always
    predicting the training default rate, and the area under the ROC curve
    (NULL unless the held-out loans hold both outcomes).  No rows when no
    loan has closed.
    """
    ledger = as_ledger(spark, source)
    t = backtest_cutoff(spark, ledger, train_share)
    if t is None:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    ended = F.when(F.col("outcome") == "defaulted", 1.0).when(F.col("outcome") == "repaid", 0.0)
    scored = scored_as_of(spark, ledger, t).withColumn("ended", ended).cache()
    known = scored.where(F.col("ended").isNotNull() & F.col("default_probability").isNotNull())
    auc = None
    if known.select("ended").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="ended", numBins=0).evaluate(known)
    rate = F.col("trained_defaults") / F.col("trained_on_loans")
    size = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
    return scored.agg(
        F.lit(t).cast("timestamp").alias("as_of"),
        F.first("method", ignorenulls=True).alias("method"),
        size("trained_on_loans"),
        size("trained_defaults"),
        F.count(F.lit(1)).alias("scored_loans"),
        F.count("ended").alias("held_out_loans"),
        F.count_if(F.col("ended") == 1.0).alias("held_out_defaults"),
        F.avg(F.pow(F.col("default_probability") - F.col("ended"), 2)).alias("brier_score"),
        F.avg(F.pow(rate - F.col("ended"), 2)).alias("base_rate_brier_score"),
        F.lit(auc).cast("double").alias("auc"),
    )
