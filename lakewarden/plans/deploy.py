"""Release jobs that validate configurations, detect schema drift and deploy table definitions."""

import json

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import Lake
from lakewarden.operators import configs, drift, json_schema, reviews, views
from lakewarden.operators.definitions import TABLE
from lakewarden.sources import projection

APP_SCHEMA_DOCUMENT = json.dumps(configs.APP_SCHEMA)


def validate_json_documents(
    spark: SparkSession, data_dir: str, *, schema: str = APP_SCHEMA_DOCUMENT
) -> DataFrame:
    """Validate the deployment configurations against a JSON Schema, and return all violations."""
    configs_df = (
        Lake(spark, data_dir).table("app_configs").select("config_id", "app_json")
    )
    return json_schema.validate_json_documents(configs_df, "app_json", schema)


def resolve_deploy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each configured table's database, locations and script path for its environment."""
    return configs.get_deploy_targets(_load_app_configs(Lake(spark, data_dir)))


def table_list_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables listed in a deployment configuration or its permissions, but not in both."""
    configs_df = Lake(spark, data_dir).table("app_configs")
    return configs.find_table_list_mismatches(configs.parse_configs(configs_df))


def deploy_application(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deploy the tables of every valid configuration, and return the action taken for each.

    Publishes the ``deployment_plan`` and the updated ``catalog_tables``. Data files and undeclared
    objects are not modified, and a rerun creates nothing new.
    """
    lake = Lake(spark, data_dir, work_dir)
    definition_dfs = _load_declared_and_deployed(lake)
    plan_df = lake.publish(
        "deployment_plan",
        configs.plan_deployment(_load_app_configs(lake), *definition_dfs),
    )
    lake.publish("catalog_tables", configs.apply_deployment(plan_df, *definition_dfs))
    return plan_df


def classify_table_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the required action and first differing aspect for each declared table or view."""
    drift_df = drift.classify_table_drift(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )
    return drift_df.select(*TABLE, "action", "aspect")


def diff_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List added and dropped columns and partition keys, and type, position or comment changes."""
    return drift.diff_columns(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )


def diff_table_attributes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List changes to table comment, bucketing, file format and location."""
    return drift.diff_table_attributes(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )


def diff_row_format(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List changes to SerDe class, SerDe properties and delimiters."""
    return drift.diff_row_format(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )


def diff_table_properties(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List added, removed and changed table properties."""
    return drift.diff_table_properties(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )


def view_deploy_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each declared view's deployment wave, or the reason it cannot be deployed."""
    return views.view_deploy_order(
        *_load_declared_and_deployed(Lake(spark, data_dir, work_dir))
    )


def drift_impacted_views(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find views that depend, directly or transitively, on a table that the release recreates."""
    declared_df, deployed_df = _load_declared_and_deployed(
        Lake(spark, data_dir, work_dir)
    )
    recreated_df = drift.classify_table_drift(declared_df, deployed_df).filter(
        "action = 'recreate'"
    )
    return views.find_dependent_views(recreated_df, declared_df)


def drift_policy_impact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the existing tags, filters and grants that apply to columns the release adds or drops."""
    lake = Lake(spark, data_dir, work_dir)
    return reviews.count_column_policies(
        reviews.find_added_and_dropped_columns(*_load_declared_and_deployed(lake)),
        lake.grants(distinct=False),
        lake.table("tag_assignments"),
        lake.table("cell_filters"),
    )


def expand_projected_partitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the partition directories of every catalog table that uses partition projection."""
    catalog_df = Lake(spark, data_dir, work_dir).table("catalog_tables")
    return projection.expand_projected_partitions(catalog_df).drop("key_values")


def _load_declared_and_deployed(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Return the declared and deployed table definitions."""
    return lake.table("declared_tables"), lake.table("catalog_tables")


def _load_app_configs(lake: Lake) -> DataFrame:
    return configs.parse_configs(lake.table("app_configs").drop("perm_json"))
