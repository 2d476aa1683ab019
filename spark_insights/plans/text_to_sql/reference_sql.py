"""Reference SQL (DuckDB dialect) stating what the text-to-SQL jobs return."""

COUNTED_CTE = """
e AS (
    SELECT *, CAST((length(instruction) - length(replace(instruction, 'CREATE TABLE', ''))) / 12 AS INTEGER) AS n_tables
    FROM sql_examples
)"""

SQL_TABLE_COUNT_FILTER_SQL = f"""
WITH {COUNTED_CTE},
k AS (SELECT count(*) AS total, count_if(n_tables BETWEEN 4 AND 9) AS kept FROM e)
SELECT example_id, n_tables, total - kept AS n_removed, 100.0 * (total - kept) / total AS pct_removed
FROM e, k WHERE n_tables BETWEEN 4 AND 9
"""

SQL_INSTRUCTION_LENGTHS_SQL = f"""
WITH {COUNTED_CTE},
l AS (
    SELECT 'all' AS stage, 'instruction' AS "column", length(instruction) AS v FROM e
    UNION ALL SELECT 'all', 'output', length(output) FROM e
    UNION ALL SELECT 'kept', 'instruction', length(instruction) FROM e WHERE n_tables BETWEEN 4 AND 9
    UNION ALL SELECT 'kept', 'output', length(output) FROM e WHERE n_tables BETWEEN 4 AND 9
)
SELECT stage, "column", count(v) AS n, CAST(min(v) AS BIGINT) AS min, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.95) AS p95, CAST(max(v) AS BIGINT) AS max
FROM l GROUP BY stage, "column"
"""

DIALECT_CTE = """
a AS (
    SELECT example_id,
           (['SQLite', 'MySQL', 'PostgreSQL'])[CAST((('0x' || substr(md5('42:' || CAST(example_id AS VARCHAR)), 1, 13))::BIGINT % 3) AS INTEGER) + 1] AS dialect,
           instruction, output
    FROM sql_examples
)"""

SQL_DIALECT_AUGMENT_SQL = f"""
WITH {DIALECT_CTE}
SELECT example_id, dialect, replace(instruction, 'Using valid SQLite', 'Using valid ' || dialect) AS instruction
FROM a
"""

RENDER_SCHEMAS_SQL = """
WITH c AS (
    SELECT DISTINCT ON (db_name, table_name, position) * FROM schema_columns
    WHERE NOT starts_with(table_name, 'sqlite_')
),
t AS (
    SELECT *, CASE
        WHEN regexp_matches(lower(coalesce(col_type, '')), 'int|real|floa|doub|num|dec') THEN 'number'
        WHEN regexp_matches(lower(coalesce(col_type, '')), 'text|char|clob') THEN 'text'
        ELSE 'others' END AS st
    FROM c
),
g AS (
    SELECT db_name, table_name,
           string_agg(col_name || ' ' || st, ', ' ORDER BY position) AS cols,
           string_agg(CASE WHEN pk > 0 THEN col_name END, ', ' ORDER BY pk) AS pks
    FROM t GROUP BY db_name, table_name
)
SELECT db_name, table_name,
       'CREATE TABLE ' || table_name || ' (' || cols ||
       CASE WHEN pks IS NOT NULL THEN ', PRIMARY KEY (' || pks || ')' ELSE '' END || ')' AS ddl
FROM g
"""

EXTRACT_CTE = """
x AS (
    SELECT example_id, output, predicted, string_split(predicted, chr(10)) AS lines FROM sql_examples
),
f AS (
    SELECT *, list_min(list_filter(list_transform(range(1, len(lines) + 1),
                                                  lambda i: CASE WHEN regexp_matches(lines[i], '^\\s*(?i:select)') THEN i END),
                                   lambda i: i IS NOT NULL)) AS first
    FROM x
),
s AS (
    SELECT example_id, output,
           CASE WHEN predicted IS NULL THEN NULL WHEN first IS NULL THEN predicted
                ELSE array_to_string(lines[first:], chr(10)) END AS sql
    FROM f
),
fin AS (
    SELECT example_id, output, sql,
           CASE WHEN sql IS NULL THEN NULL
                WHEN ends_with(regexp_replace(sql, '^\\s+|\\s+$', '', 'g'), ';') THEN regexp_replace(sql, '^\\s+|\\s+$', '', 'g')
                ELSE regexp_replace(sql, '^\\s+|\\s+$', '', 'g') || ';' END AS final
    FROM s
)"""

EXTRACT_SQL_SQL = f"""
WITH {EXTRACT_CTE}
SELECT example_id, sql, final FROM fin
"""

EXTRACT_STATEMENTS_SQL = """
WITH m AS (
    SELECT example_id, regexp_extract_all(predicted, '(?is)SELECT\\s.*?;') AS ms FROM sql_examples
    WHERE predicted IS NOT NULL
)
SELECT example_id, CAST(i AS INTEGER) AS pos, ms[i] AS statement
FROM m, range(1, len(ms) + 1) r(i)
"""

SQL_TOKEN_OVERLAP_SQL = f"""
WITH {EXTRACT_CTE},
sets AS (
    SELECT list_distinct(list_filter(string_split_regex(coalesce(output, ''), '\\s+'), lambda t: t <> '')) AS t,
           list_distinct(list_filter(string_split_regex(coalesce(final, ''), '\\s+'), lambda t: t <> '')) AS p
    FROM fin
),
c AS (
    SELECT sum(len(list_filter(p, lambda x: list_contains(t, x)))) AS tp,
           sum(len(list_filter(p, lambda x: NOT list_contains(t, x)))) AS fp,
           sum(len(list_filter(t, lambda x: NOT list_contains(p, x)))) AS fn
    FROM sets
),
r AS (
    SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM c
)
SELECT tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       recall AS accuracy
FROM r
"""

DATABASE_SCHEMA_TEXT_SQL = """
WITH cols AS (
    SELECT DISTINCT ON (db_name, table_name, position) * FROM schema_columns WHERE NOT starts_with(table_name, 'sqlite_')),
tables AS (
    SELECT db_name, table_name, arg_max(col_name, position) AS last_column, min(col_name) FILTER (WHERE pk = 1) AS key,
           string_agg('    ' || col_name || ' ' || CASE WHEN coalesce(col_type, '') = '' THEN 'any' ELSE col_type END, ',' || chr(10) ORDER BY position) AS lines,
           string_agg(col_name, ', ' ORDER BY pk) FILTER (WHERE pk > 0) AS keys
    FROM cols GROUP BY ALL),
linked AS (
    SELECT *, lag(table_name) OVER w AS to_table, lag(key) OVER w AS to_column FROM tables WINDOW w AS (PARTITION BY db_name ORDER BY table_name)),
texts AS (
    SELECT db_name, table_name, 'CREATE TABLE ' || table_name || ' (' || chr(10) || lines
        || coalesce(',' || chr(10) || '    primary key (' || keys || ')', '')
        || coalesce(',' || chr(10) || '    foreign key (' || last_column || ') references ' || to_table || '(' || to_column || ')', '')
        || chr(10) || ')' AS body
    FROM linked)
SELECT db_name, count(*)::INT AS n_tables, string_agg(body, chr(10) || chr(10) ORDER BY table_name) AS schema_text FROM texts GROUP BY db_name
"""
