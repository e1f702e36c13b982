"""Run the warehouse SQL statements that Spark can parse but does not support on Parquet tables.

``DELETE``, ``UPDATE``, ``MERGE``, ``TRUNCATE`` and ``CREATE OR REPLACE TABLE ... AS`` each run as a single table
rewrite, so a failed statement is never partially applied. Their clauses are extracted with Spark's own parser.
"""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablehaul.functions.names import quote
from tablehaul.jvm import items, get_class_name
from tablehaul.operators.merge import MergeAction, Merge, apply_actions
from tablehaul.plans.sql_text import SqlText
from tablehaul.sinks.warehouse import Table, Transform, Warehouse
from tablehaul.storage import written

_DML_PLAN_PATTERN = re.compile(r"'(DeleteFromTable|UpdateTable|MergeIntoTable)\b")
_SUBQUERY_PATTERN = re.compile(r"(exists|list|scalar-subquery)#\d")

# Spark lacks DELETE ... USING and UPDATE ... FROM. Map their ``SqlText.outline`` patterns to Spark SQL templates.
_JOIN_DML_REWRITES = {
    r"DELETE\s+FROM\b(?P<target>.+?) \bUSING\b(?P<source>.+?) \bWHERE\b(?P<condition>.+)": (
        "DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} WHERE {condition})"
    ),
    r"""UPDATE\b(?P<target>.+?) \bSET\b(?P<values>.+?) (?<!DISTINCT)(?<!\s)\s+FROM\b(?P<source>.+?)
        \bWHERE\b(?P<condition>.+)""": (
        "MERGE INTO {target} USING {source} ON {condition} WHEN MATCHED THEN UPDATE SET {values}"
    ),
}


def validate_statement(spark: SparkSession, statement: SqlText) -> None:
    """Raise if Spark cannot parse ``statement``, or if it contains DML in an unsupported position."""
    # Spark would parse a trailing WHERE left by an empty placeholder as a table alias and modify every row.
    if statement.match(r".*\sWHERE") is not None:
        raise ValueError("the WHERE lacks its condition")
    # The value of ``${name}`` is not known until the statement runs.
    if "${" in statement.text:
        return
    plan = _parse_plan(spark, statement)
    has_nested_dml = get_class_name(plan) in (
        "UnresolvedWith",
        "CompoundBody",
    ) and _DML_PLAN_PATTERN.search(plan.treeString())
    # A catalog plugin may provide tables on which Spark supports DML natively.
    if has_nested_dml and not any(
        conf_key.startswith("spark.sql.catalog.") for conf_key in spark.conf.getAll
    ):
        raise ValueError(
            "DELETE, UPDATE and MERGE cannot follow WITH or stand inside BEGIN ... END"
        )


def run_statement(warehouse: Warehouse, statement: SqlText) -> DataFrame | None:
    """Run one statement. For a query, return its unevaluated DataFrame.

    DML on non-Parquet tables is delegated to Spark. So is ``INSERT``, after detaching the table so it owns its files.
    """
    spark = warehouse.spark
    plan = _parse_plan(spark, statement)
    if get_class_name(plan) in _STATEMENT_HANDLERS and (
        table := _resolve_parquet_table(warehouse, plan)
    ):
        _STATEMENT_HANDLERS[get_class_name(plan)](table, plan)
        return None
    inner_plan = plan.child() if get_class_name(plan) == "UnresolvedWith" else plan
    if get_class_name(inner_plan) == "InsertIntoStatement" and (
        table := _resolve_parquet_table(warehouse, inner_plan)
    ):
        table.detach()
    result_df = spark.sql(_to_spark_sql(statement))
    return result_df if result_df.columns else None


def _to_spark_sql(statement: SqlText) -> str:
    for pattern, template in _JOIN_DML_REWRITES.items():
        if clauses := statement.match(pattern):
            return template.format(
                **{name: clause.text for name, clause in clauses.items()}
            )
    return statement.text


def _parse_plan(spark: SparkSession, statement: SqlText) -> JavaObject:
    return (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(_to_spark_sql(statement))
    )


def _get_target_relation(plan: JavaObject) -> JavaObject:
    match get_class_name(plan):
        case "MergeIntoTable":
            return plan.targetTable()
        case "ReplaceTableAsSelect":
            return plan.name()
    return plan.table()


def _get_name_parts(relation: JavaObject) -> list[str]:
    """Return the parts of a table's qualified name, or an empty list for a subquery or computed identifier."""
    match get_class_name(relation):
        case "SubqueryAlias":
            return _get_name_parts(relation.child())
        case "UnresolvedIdentifier":
            return items(relation.nameParts())
        case "UnresolvedRelation" | "UnresolvedTable":
            return items(relation.multipartIdentifier())
    return []


def _get_alias(relation: JavaObject) -> str:
    return (
        relation.alias()
        if get_class_name(relation) == "SubqueryAlias"
        else (_get_name_parts(relation) or ["source"])[-1]
    )


def _resolve_parquet_table(warehouse: Warehouse, plan: JavaObject) -> Table | None:
    """Return the statement's target table if it is stored as Parquet or will be created as Parquet."""
    catalog = warehouse.spark.catalog
    name_parts = _get_name_parts(_get_target_relation(plan))
    is_ctas = _is_parquet_ctas(plan)
    if not 0 < len(name_parts) <= 3 or is_ctas != (
        get_class_name(plan) == "ReplaceTableAsSelect"
    ):
        return None
    defaults = [catalog.currentCatalog(), catalog.currentDatabase()]
    catalog_name, database, table_name = defaults[: 3 - len(name_parts)] + name_parts
    if catalog_name.lower() != "spark_catalog" or not catalog.databaseExists(
        f"spark_catalog.{quote(database)}"
    ):
        return None
    partition_by = (
        [transform.ref().fieldNames()[0] for transform in items(plan.partitioning())]
        if is_ctas
        else None
    )
    table = warehouse.table(f"{database}.{table_name}", partition_by)
    layout = table.entry.layout()
    if layout is None:
        return table if is_ctas else None
    table.entry.recover()
    shadowed_by_temp_view = catalog.getTable(
        ".".join(map(quote, name_parts))
    ).isTemporary
    return table if layout.provider == "parquet" and not shadowed_by_temp_view else None


def _is_parquet_ctas(plan: JavaObject) -> bool:
    """Check whether ``plan`` is a ``CREATE OR REPLACE TABLE ... AS`` for plain Parquet with no explicit location."""
    if (
        get_class_name(plan) != "ReplaceTableAsSelect"
        or not plan.orCreate()
        or plan.tableSpec().location().isDefined()
    ):
        return False
    identity_partitioned = all(
        get_class_name(transform) == "IdentityTransform"
        for transform in items(plan.partitioning())
    )
    return identity_partitioned and all(
        provider.lower() == "parquet" for provider in items(plan.tableSpec().provider())
    )


def _rows(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def _to_column(spark: SparkSession, expression: JavaObject) -> Column:
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            expression
        )
    )


def _action(table: Table, clause: JavaObject, source_alias: str = "") -> MergeAction:
    """Build a ``MergeAction`` from an ``UPDATE`` statement or a ``WHEN`` clause of a ``MERGE``."""
    spark, values = table.spark, None
    if get_class_name(clause).endswith("StarAction"):
        values = {
            name: col(f"{quote(source_alias)}.{quote(name)}")
            for name in table.schema().names
        }
    elif get_class_name(clause) != "DeleteAction":
        assignments = items(clause.assignments())
        values = {
            items(item.key().nameParts())[-1]: _to_column(spark, item.value())
            for item in assignments
        }
    return MergeAction(
        values,
        *(_to_column(spark, condition) for condition in items(clause.condition())),
    )


def _run_create(table: Table, plan: JavaObject) -> None:
    table.replace(_rows(table.spark, plan.query()))


def _run_truncate(table: Table, plan: JavaObject) -> None:
    table.create(table.schema())


def _run_delete(table: Table, plan: JavaObject) -> None:
    condition = _to_column(table.spark, plan.condition())
    _rewrite_if_matched(
        table, plan, condition, lambda df: df.filter(~coalesce(condition, lit(False)))
    )


def _run_update(table: Table, plan: JavaObject) -> None:
    action = _action(table, plan)
    alias = _get_alias(plan.table())
    _rewrite_if_matched(
        table,
        plan,
        action.condition,
        lambda df: apply_actions(df, alias, [action], df.schema),
    )


def _rewrite_if_matched(
    table: Table, plan: JavaObject, condition: Column, transform: Transform
) -> None:
    """Rewrite the table unless no row matches. With a subquery, skip that check, as it would need a costly join."""
    alias = _get_alias(plan.table())

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.alias(alias).filter(condition)

    if (
        _SUBQUERY_PATTERN.search(plan.treeString())
        or not filter_affected(table.read()).isEmpty()
    ):
        table.rewrite(filter_affected, lambda df: transform(df.alias(alias)))


def _run_merge(table: Table, plan: JavaObject) -> None:
    """Run a ``MERGE``, materializing the source once so every step sees the same rows even if it is a live view."""
    source_alias = _get_alias(plan.sourceTable())
    condition = plan.mergeCondition()
    clause_groups = (
        plan.matchedActions(),
        plan.notMatchedActions(),
        plan.notMatchedBySourceActions(),
    )
    actions = [
        [_action(table, clause, source_alias) for clause in items(group)]
        for group in clause_groups
    ]
    with written(_rows(table.spark, plan.sourceTable()), "merge-source") as source_df:
        condition_text = condition.treeString().lower()
        join_cols = [
            name
            for name in source_df.columns
            if name.lower() in condition_text
            or _SUBQUERY_PATTERN.search(condition_text)
        ]
        join_condition = _to_column(table.spark, condition)
        merge = Merge(
            _get_alias(plan.targetTable()),
            source_alias,
            source_df,
            join_condition,
            join_cols,
            *actions,
        )
        merge.refuse_double_matches(table.read())
        inserts_df = (
            merge.inserted(table.read(), table.schema())
            if merge.only_in_source
            else None
        )
        table.rewrite(merge.affected, merge.changed, inserts_df)


_STATEMENT_HANDLERS = {
    "ReplaceTableAsSelect": _run_create,
    "TruncateTable": _run_truncate,
    "DeleteFromTable": _run_delete,
    "UpdateTable": _run_update,
    "MergeIntoTable": _run_merge,
}
