"""Reports on client companies' employees and service tiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from martsmith.feeds import read_table
from martsmith.functions.text import literal
from martsmith.operators.reshape import promote

# Service tiers by exact company name. All other companies get the default tier.
TIERS = {"FamilyCo": "Premium", "OldCo": "Legacy"}
DEFAULT_TIER = "Standard"


def assign_service_tier(company_col: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {literal(tier)}" for name, tier in TIERS.items()
    )
    return expr(f"CASE {company_col} {when_clauses} ELSE {literal(DEFAULT_TIER)} END")


def employee_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's company, first name and service tier."""
    employees = promote(
        read_table(spark, data_dir, "employees"), {"first_name": "employee.firstname"}
    )
    return employees.select(
        "company", "first_name", assign_service_tier("company").alias("tier")
    )


def nested_field_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the employee struct into a contact list."""
    fields = {
        "first_name": "employee.firstname",
        "last_name": "employee.lastname",
        "email": "employee.email",
    }
    return promote(read_table(spark, data_dir, "employees"), fields).drop("employee")


def case_when_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by exact company name and tier, exposing misspellings that fall back to the default tier."""
    by_company = read_table(spark, data_dir, "employees").groupBy(
        "company", assign_service_tier("company").alias("tier")
    )
    return by_company.agg(count("*").alias("employee_count"))
