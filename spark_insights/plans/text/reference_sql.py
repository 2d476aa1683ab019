"""Reference SQL (DuckDB dialect) stating what the text jobs return."""

TOKENS = r"""list_filter(string_split_regex(coalesce(regexp_replace(lower({c}), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{{|}}~]', '', 'g'), ''), '\s+'), lambda t: t <> '')"""

TFIDF_CTE = f"""
toks AS (SELECT doc_id, unnest({TOKENS.format(c="text")}) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM toks GROUP BY ALL),
idf AS (SELECT term, ln((1.0 + (SELECT count(*) FROM documents)) / (1.0 + count(*))) + 1 AS idf FROM tf GROUP BY term),
w AS (SELECT doc_id, term, tf, tf * idf AS w FROM tf JOIN idf USING (term)),
dw AS (SELECT doc_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w)"""

DOCUMENT_TFIDF_SQL = f"""
WITH {TFIDF_CTE}
SELECT * FROM dw
"""

BENCHMARK_BEST_MATCH_SQL = f"""
WITH {TFIDF_CTE},
qt AS (SELECT item_id, unnest({TOKENS.format(c="text")}) AS term FROM benchmark),
qtf AS (SELECT item_id, term, count(*) * any_value(idf) AS w FROM qt JOIN idf USING (term) GROUP BY item_id, term),
qw AS (SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS wq FROM qtf),
s AS (SELECT item_id, doc_id, sum(wq * weight) AS cosine FROM qw JOIN dw USING (term) GROUP BY item_id, doc_id),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 12) DESC, doc_id) AS rn FROM s) WHERE rn = 1)
SELECT q.item_id, b.doc_id, b.cosine FROM benchmark q LEFT JOIN b USING (item_id)
"""

DOCUMENT_TOKENS_SQL = r"""
SELECT doc_id, t AS tokens, CAST(len(t) AS INTEGER) AS n FROM (
    SELECT doc_id, coalesce(list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'),
                   lambda w: w NOT IN ('the','a','an','and','or','of','to','in','it','is','this','that','so','just')),
                   []) AS t
    FROM documents
)
"""

NEAREST_VECTORS_SQL = """
WITH p AS (SELECT vec_id AS probe_id, embedding AS pe FROM embeddings WHERE label = 0),
d AS (
    SELECT probe_id, vec_id,
           round_even(sqrt(list_sum(list_transform(range(1, len(pe) + 1),
                lambda i: (CAST(pe[i] AS DOUBLE) - CAST(embedding[i] AS DOUBLE)) * (CAST(pe[i] AS DOUBLE) - CAST(embedding[i] AS DOUBLE))))) * 1000, 0) / 1000 AS distance
    FROM p JOIN embeddings e ON e.vec_id <> p.probe_id
),
r AS (SELECT probe_id, CAST(row_number() OVER (PARTITION BY probe_id ORDER BY distance, vec_id) AS INTEGER) AS rank,
             vec_id, distance FROM d)
SELECT * FROM r WHERE rank <= 5
"""

EMBEDDING_GRAM_SQL = """
WITH c AS (SELECT vec_id AS k, unnest(range(len(embedding))) AS j, CAST(unnest(embedding) AS DOUBLE) AS v
           FROM embeddings)
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v FROM c a JOIN c b USING (k) GROUP BY a.j, b.j
"""
