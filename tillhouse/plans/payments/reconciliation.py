"""Reconcile sales with their payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, amounts_differ
from tillhouse.functions.text import normalized
from tillhouse.operators.constraints import Key, key_figures
from tillhouse.operators.figures import combine_metrics
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.tables import Source, read_table


def has_status(status: str) -> Column:
    """Check whether a payment has the given status, ignoring case and surrounding spaces."""
    return normalized("status") == status.upper()


def unpaid_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales with no payment records, not even a failed attempt."""
    payment_sale_ids = (
        read_table(spark, source, "ops_payments").select("sale_id").distinct()
    )
    unpaid = read_table(spark, source, "ops_sales").join(
        payment_sale_ids, "sale_id", "anti"
    )
    return unpaid.select("sale_id", "client_id", "total_amount", "sale_date_time")


def payment_amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return individual payments that differ from their sale's total by more than one cent."""
    sales = read_table(spark, source, "ops_sales").select(
        "sale_id", F.col("total_amount").alias("sale_amount")
    )
    payments = read_table(spark, source, "ops_payments").select(
        "payment_id", "sale_id", F.col("amount").alias("payment_amount")
    )
    return (
        join_lookups(payments, {"sale_id": sales}, "inner", row_id="payment_id")
        .filter(amounts_differ("sale_amount", "payment_amount"))
        .select("payment_id", "sale_id", "sale_amount", "payment_amount")
        .withColumn("difference", F.abs(F.col("sale_amount") - F.col("payment_amount")))
    )


def payment_status_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment count and total amount by status."""
    return (
        read_table(spark, source, "ops_payments")
        .groupBy(normalized("status").alias("status"))
        .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
    )


def sale_settlement_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each sale with its total completed payments, allowing for retries and split payments."""
    is_completed = has_status("completed")
    payment_totals = (
        read_table(spark, source, "ops_payments")
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("attempts"),
            F.sum(F.when(is_completed, F.col("amount"))).alias("paid"),
            F.max(F.when(is_completed, F.col("payment_date"))).alias("last_paid_at"),
        )
    )
    paid_amount = F.coalesce("paid", F.lit(0)).cast(TOTAL_TYPE)
    balance = (F.col("total_amount") - paid_amount).cast(TOTAL_TYPE)
    settlement_status = (
        F.when(F.isnull("attempts"), "no_payment")
        .when(~amounts_differ("total_amount", paid_amount), "settled")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    sales = read_table(spark, source, "ops_sales")
    return sales.join(payment_totals, "sale_id", "left").select(
        "sale_id",
        "total_amount",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        paid_amount.alias("paid_amount"),
        balance.alias("balance"),
        "last_paid_at",
        settlement_status.alias("settlement"),
    )


def payment_integrity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments with an unknown sale, an unknown client or a negative amount."""
    payments = read_table(spark, source, "ops_payments")
    foreign_keys = {
        "sale": Key(payments, "sale_id", read_table(spark, source, "ops_sales")),
        "client": Key(payments, "client_id", read_table(spark, source, "ops_clients")),
    }
    payment_counts = payments.agg(
        F.count("*").alias("total_payments"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )
    return combine_metrics(payment_counts, key_figures(foreign_keys)).select(
        "total_payments",
        F.col("sale_orphans").alias("unknown_sales"),
        F.col("client_orphans").alias("unknown_clients"),
        "negative_amounts",
        (F.col("sale_orphans") + F.col("client_orphans") > 0).alias(
            "integrity_warning"
        ),
    )
