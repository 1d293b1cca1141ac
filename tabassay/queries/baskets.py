"""Market basket analysis queries: frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tabassay.operators import transactions
from tabassay.operators.itemsets import apriori, association_rules, fp_growth
from tabassay.operators.roles import infer_roles
from tabassay.plans.association import mine_rules
from tabassay.queries.inputs import ENGINE_MEASURES
from tabassay.sources.outputs import OutputFolder
from tabassay.sources.tables import read_table


def association_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules from categorical shipment columns, and save the itemsets, rules and a summary."""
    shipments = read_table(spark, sf_dir, "shipments")
    outputs = OutputFolder.for_job(spark, "association_rules_report")
    return mine_rules(shipments, infer_roles(shipments, "shipment_id"), outputs)


def binary_table_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules for add-ons that customers book together."""
    return association_rules(
        apriori(
            transactions.from_binary_table(read_table(spark, sf_dir, "booking_addons"))
        )
    )


def quartile_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent itemsets of low and high engine measures, binned by quartile."""
    return apriori(
        transactions.from_quartiles(
            read_table(spark, sf_dir, "engine_checks"), ENGINE_MEASURES
        )
    ).table()


def basket_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent itemsets of products bought together at the counter."""
    return apriori(
        transactions.from_lines(
            read_table(spark, sf_dir, "basket_lines"), "basket_id", "product"
        )
    ).table()


def basket_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules for counter purchases using FP-growth."""
    baskets = transactions.from_lines(
        read_table(spark, sf_dir, "basket_lines"), "basket_id", "product"
    )
    return association_rules(fp_growth(baskets))
