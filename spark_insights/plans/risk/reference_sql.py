"""Reference SQL (DuckDB dialect) stating what the request validation and conforming return."""

from spark_insights.plans.risk.records import DOUBLES, FLAGS, FLAGS_DEFAULT_ONE, INTEGERS, OTHER_FEATURES


def _numeric(field: str, whole: bool) -> tuple[str, str, str]:
    t = f"json_type(payload, '$.{field}')"
    absent = f"({t} IS NULL OR {t} = 'NULL')"
    num = f"(CASE WHEN {t} <> 'BOOLEAN' THEN TRY_CAST(trim(json_extract_string(payload, '$.{field}')) AS DOUBLE) END)"
    ok = f"({num} IS NOT NULL AND NOT isnan({num}) AND abs({num}) <> 'inf'::DOUBLE" + \
         (f" AND {num} = floor({num}))" if whole else ")")
    return absent, ok, num


def _validation_sql() -> str:
    errs, typed, defaulted = [], [], []
    for f in FLAGS:
        a, ok, num = _numeric(f, True)
        d = 1 if f in FLAGS_DEFAULT_ONE else 0
        errs.append(f"CASE WHEN NOT {a} AND NOT {ok} THEN '{f}' END")
        typed.append(f"CASE WHEN {a} THEN {d} WHEN {ok} THEN CAST({num} AS INTEGER) END AS {f}")
        defaulted.append(f"CAST({a} AS INTEGER)")
    for f, d in INTEGERS.items():
        a, ok, num = _numeric(f, True)
        errs.append(f"CASE WHEN NOT {a} AND NOT {ok} THEN '{f}' END")
        typed.append(f"CASE WHEN {a} THEN {d} WHEN {ok} THEN CAST({num} AS INTEGER) END AS {f}")
        defaulted.append(f"CAST({a} AS INTEGER)")
    for f, d in DOUBLES.items():
        a, ok, num = _numeric(f, False)
        errs.append(f"CASE WHEN NOT {a} AND NOT {ok} THEN '{f}' END")
        typed.append(f"CASE WHEN {a} THEN {d} WHEN {ok} THEN {num} END AS {f}")
        defaulted.append(f"CAST({a} AS INTEGER)")
    for f, d in (("Sex", "'Female'"), ("Cath", "NULL")):
        t = f"json_type(payload, '$.{f}')"
        a = f"({t} IS NULL OR {t} = 'NULL')"
        errs.append(f"CASE WHEN NOT {a} AND {t} <> 'VARCHAR' THEN '{f}' END")
        typed.append(f"CASE WHEN {a} THEN {d} WHEN {t} = 'VARCHAR' THEN json_extract_string(payload, '$.{f}') END AS {f}")
        if f == "Sex":
            defaulted.append(f"CAST({a} AS INTEGER)")
    return f"""
WITH r AS (
    SELECT request_id, payload,
           coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object
    FROM risk_requests
),
v AS (
    SELECT request_id, is_object,
           CASE WHEN is_object THEN list_sort(list_filter([{", ".join(errs)}], lambda e: e IS NOT NULL)) END AS errs,
           CASE WHEN is_object THEN {" + ".join(defaulted)} END AS n_def,
           {", ".join(f"CASE WHEN is_object THEN ({t.rsplit(' AS ', 1)[0]}) END AS {t.rsplit(' AS ', 1)[1]}" for t in typed)}
    FROM r
),
checked AS (
    SELECT *, CASE WHEN NOT is_object THEN 'unparsable' WHEN len(errs) > 0 THEN 'invalid' ELSE 'ok' END AS status
    FROM v
)"""


VALIDATION_CTE = _validation_sql()

RISK_REQUEST_VALIDATION_SQL = VALIDATION_CTE + """
SELECT request_id, status, CASE WHEN is_object THEN errs ELSE CAST([] AS VARCHAR[]) END AS errors,
       CAST(coalesce(n_def, 0) AS INTEGER) AS n_defaulted
FROM checked
"""

_FEATURE_ROWS = ["SELECT request_id, 'Sex_Male' AS feature, CAST(Sex = 'Male' AS DOUBLE) AS value FROM ok"] + \
    [f"SELECT request_id, '{f}_1', CAST({f} AS DOUBLE) FROM ok" for f in FLAGS] + \
    [f"SELECT request_id, '{f}', CAST({f} AS DOUBLE) FROM ok" for f in OTHER_FEATURES]

RISK_FEATURE_CONFORM_SQL = VALIDATION_CTE + """,
ok AS (SELECT * FROM checked WHERE status = 'ok'),
long AS (
""" + "\n    UNION ALL ".join(_FEATURE_ROWS) + """
)
SELECT request_id, feature, coalesce(value, 0.0) AS value FROM long
"""
