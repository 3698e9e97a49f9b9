"""Learning which feed records the CRM will reject, from past error logs.

Every readable error-log detail is a labelled example: a record with one or
more errors was rejected, a record with an empty error list was written.
Records become tokens (field names, and each value's shape: letters, digits
and punctuation classes), with the write-back flow as one more token.  A
multinomial Naive Bayes model is counted with ordinary aggregations, so
training is one shuffle over (label, token) pairs however large the logs
are.  Feed rows of the repair rules are scored with the same tokens before
they are written back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.operators.sizing import broadcast_if_small
from riparo.plans.repair import rules as R
from riparo.sources.error_logs import ErrorLogs
from riparo.sources.tables import Catalog

# Laplace smoothing.  Large enough that tokens seen a handful of times do not
# outvote the base rate.
SMOOTHING = 50.0

# Feed columns of each automation, by the CRM field name the write-back sets.
FEED_FIELDS = {
    "activation_date_fix": {"Id": "assetid", "vlocity_cmt__ActivationDate__c": "date_to_update"},
    "asset_termination_fix": {
        "Id": "id",
        "Status": "status",
        "vlocity_cmt__ProvisioningStatus__c": "vlocity_cmt__provisioningstatus__c",
        "vlocity_cmt__DisconnectDate__c": "vlocity_cmt__disconnectdate__c",
        "vlocity_cmt__Action__c": "vlocity_cmt__action__c",
    },
    "contact_email_fix": {"Id": "id", "Email": "email_to_update"},
    "termination_reason_fix": {"Id": "id", "Causale_Cessazione__c": "causale_cessazione__c"},
}


def value_shape(value: Column) -> Column:
    """A value's shape: runs of upper-case letters A, lower-case a, digits 9."""
    s = F.regexp_replace(value, r"\p{Lu}+", "A")
    s = F.regexp_replace(s, r"\p{Ll}+", "a")
    s = F.regexp_replace(s, r"\p{Nd}+", "9")
    return F.when(value.isNull(), F.lit("<null>")).when(value == "", F.lit("<empty>")).otherwise(s)


def record_tokens(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., token) from ``record`` (map) and ``flow`` of each row."""
    fields = df.select(*keys, "flow", F.explode("record").alias("field", "value"))
    # Record ids are opaque keys: their shape says nothing about rejection.
    shape = F.when(
        F.lower(F.col("field")) != "id",
        F.concat(F.lit("shape:"), F.col("field"), F.lit("="), value_shape(F.col("value"))),
    )
    field_tokens = fields.select(
        *keys,
        F.explode(F.array(F.concat(F.lit("field:"), F.col("field")), shape)).alias("token"),
    ).where(F.col("token").isNotNull())
    flow_tokens = df.select(*keys, F.concat(F.lit("flow:"), F.col("flow")).alias("token"))
    return field_tokens.unionByName(flow_tokens)


def labelled_examples(object_put: DataFrame, execution: DataFrame) -> DataFrame:
    """(object_key, line_no, detail_no, flow, record, rejected) of readable details."""
    logs = ErrorLogs(object_put)
    flows = execution.select("executionId", F.col("flowName").alias("flow")).distinct()
    ok = logs.details.where(F.col("status") == "ok")
    return ok.join(flows, "executionId", "left").select(
        "object_key", "line_no", "detail_no",
        F.coalesce(F.col("flow"), F.lit("unknown")).alias("flow"),
        "record",
        (F.size("errors") > 0).alias("rejected"),
    )


EXAMPLE_KEYS = ["object_key", "line_no", "detail_no"]


def train(examples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Model table: (token, log_lik_reject, log_lik_accept) plus a prior row.

    The prior is the row with token NULL.  Log-likelihoods use Laplace
    smoothing over the vocabulary.
    """
    toks = record_tokens(examples, EXAMPLE_KEYS).join(examples.select(*EXAMPLE_KEYS, "rejected"), EXAMPLE_KEYS)
    counts = toks.groupBy("token").agg(
        F.count_if(F.col("rejected")).alias("n_rej"), F.count_if(~F.col("rejected")).alias("n_acc")
    ).checkpoint(eager=True)
    totals = counts.agg(F.sum("n_rej").alias("t_rej"), F.sum("n_acc").alias("t_acc"), F.count(F.lit(1)).alias("v")).first()
    priors = examples.agg(F.count_if(F.col("rejected")).alias("p_rej"), F.count_if(~F.col("rejected")).alias("p_acc")).first()
    a = smoothing
    t_rej, t_acc, v = float(totals.t_rej or 0), float(totals.t_acc or 0), float(totals.v or 0)
    model = counts.select(
        "token",
        F.log((F.col("n_rej") + a) / F.lit(t_rej + a * v)).alias("log_lik_reject"),
        F.log((F.col("n_acc") + a) / F.lit(t_acc + a * v)).alias("log_lik_accept"),
    )
    n = float((priors.p_rej or 0) + (priors.p_acc or 0)) + 2 * a
    prior = model.sparkSession.createDataFrame(
        [(None, math.log(((priors.p_rej or 0) + a) / n), math.log(((priors.p_acc or 0) + a) / n))],
        "token string, log_lik_reject double, log_lik_accept double",
    )
    return model.unionByName(prior)


def score(rows: DataFrame, keys: list[str], model: DataFrame) -> DataFrame:
    """Per row: reject_probability from the model (unseen tokens are ignored)."""
    toks = record_tokens(rows, keys)
    m = broadcast_if_small(model.where(F.col("token").isNotNull()))
    prior = model.where(F.col("token").isNull()).select(
        F.col("log_lik_reject").alias("_pr"), F.col("log_lik_accept").alias("_pa")
    )
    sums = toks.join(m, "token").groupBy(*keys).agg(
        F.sum("log_lik_reject").alias("_lr"), F.sum("log_lik_accept").alias("_la")
    )
    base = rows.select(*keys).distinct().join(sums, keys, "left")
    pr = prior.first()
    diff = (F.coalesce(F.col("_la"), F.lit(0.0)) + F.lit(pr._pa)) - (F.coalesce(F.col("_lr"), F.lit(0.0)) + F.lit(pr._pr))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(diff, F.lit(700.0))))
    return base.select(*keys, prob.alias("reject_probability"))


def feed_records(tables: dict[str, DataFrame], as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Feed rows of the four automations as (automation_name, record_id, flow, record)."""
    out = None
    for automation, rule in C.AUTOMATIONS.items():
        fields = FEED_FIELDS[automation]
        rows = R.run_rule(rule, tables, as_of)
        record = F.create_map(*[x for name, col in fields.items() for x in (F.lit(name), F.col(col).cast("string"))])
        part = rows.select(
            F.lit(automation).alias("automation_name"),
            F.col(fields["Id"]).alias("record_id"),
            F.lit(automation).alias("flow"),
            record.alias("record"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def writeback_reject_classifier(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, threshold: float = 0.5) -> DataFrame:
    """Score every current feed row with the chance that write-back rejects it.

    Trained on all error logs of past executions.  Columns: automation_name,
    record_id, reject_probability, predicted_reject.
    """
    cat = Catalog(spark, root)
    model = train(labelled_examples(cat.object_put, cat.writeback_execution)).checkpoint(eager=True)
    rows = feed_records(R.crm_tables(spark, root), as_of).dropDuplicates(["automation_name", "record_id"])
    scored = score(rows, ["automation_name", "record_id"], model)
    return scored.select(
        "automation_name", "record_id", "reject_probability",
        (F.col("reject_probability") >= threshold).alias("predicted_reject"),
    )


def holdout_accuracy(examples: DataFrame, test_share: int = 20, smoothing: float = SMOOTHING) -> tuple[float, float]:
    """(accuracy, majority-class accuracy) on a held-out share of the examples.

    Examples are split by a hash of their key, so the split is stable.
    """
    bucket = F.pmod(F.xxhash64(*EXAMPLE_KEYS), F.lit(100))
    train_set = examples.where(bucket >= test_share)
    test_set = examples.where(bucket < test_share)
    model = train(train_set, smoothing)
    s = score(test_set, EXAMPLE_KEYS, model).join(test_set.select(*EXAMPLE_KEYS, "rejected"), EXAMPLE_KEYS)
    r = s.agg(
        F.avg(((F.col("reject_probability") >= 0.5) == F.col("rejected")).cast("double")).alias("acc"),
        F.avg(F.col("rejected").cast("double")).alias("rate"),
    ).first()
    rate = float(r.rate or 0.0)
    return float(r.acc or 0.0), max(rate, 1.0 - rate)
