"""Reference SQL for the table-driven jobs, in DuckDB's dialect.

Each constant is one self-contained statement over the Parquet tables
registered as views under their own names (``meta_rows``, ``id_crosswalk``,
``prior_triples``, ``prov_history``, ``file_listing``, ``ingest_ledger``).
They restate each job's rules in plain SQL, with window functions where the
Spark jobs reduce and join, so the test suite can check one against the
other.  The base IRI is the tables' own namespace.
"""

from __future__ import annotations

import re

from bibweave.functions.text import IRI_UNSAFE_CHARS
from bibweave.plans.build import DEFAULT_BASE_IRI
from bibweave.vocab import (
    CITES,
    DATACITE,
    DCT_TITLE,
    EXPRESSION_CLASS,
    HAS_IDENTIFIER,
    HAS_LITERAL,
    IDENTIFIER_CLASS,
    RDF_TYPE,
    RDFS_LABEL,
    USES_SCHEME,
    XSD_STRING,
)

B = DEFAULT_BASE_IRI
# Whitespace of str.isspace, in RE2 syntax.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _title_key(expr: str) -> str:
    # DuckDB lower-cases U+0130 to a plain i; Python (and Spark) give i + U+0307.
    return f"trim(regexp_replace(lower(replace({expr}, chr(304), 'i' || chr(775))), '{WS}+', ' ', 'g'))"



def _esc(expr: str) -> str:
    out = expr
    for ch in IRI_UNSAFE_CHARS:
        out = f"replace({out}, chr({ord(ch)}), '%{ord(ch):02X}')"
    return out


def _cls(expr: str) -> str:
    low = f"lower({expr})"
    return (
        f"(CASE WHEN contains({low}, 'doi') THEN 'doi' WHEN contains({low}, 'issn') THEN 'issn' "
        f"WHEN contains({low}, 'wikidata') THEN 'wikidata' WHEN contains({low}, 'openalex') THEN 'openalex' END)"
    )


def _flags(name: str, links: str) -> str:
    return f"""
{name} AS (
  SELECT r.br_iri,
         coalesce(bool_or({_cls('l.scheme')} = 'doi'), false) AS has_doi,
         coalesce(bool_or({_cls('l.scheme')} = 'issn'), false) AS has_issn,
         coalesce(bool_or({_cls('l.scheme')} = 'wikidata'), false) AS has_wikidata,
         coalesce(bool_or({_cls('l.scheme')} = 'openalex'), false) AS has_openalex
  FROM resources r LEFT JOIN {links} l ON l.br_iri = r.br_iri
  GROUP BY r.br_iri)"""


def _pick(cand: str) -> str:
    return f"""
  SELECT br_iri, '{B}id/' || {_esc('to_literal')} AS id_iri, to_scheme AS scheme, to_literal AS literal,
         'enriched' AS origin
  FROM (SELECT *, row_number() OVER (PARTITION BY br_iri, cls
                                     ORDER BY priority NULLS LAST, to_literal, to_scheme) AS rn
        FROM {cand}) WHERE rn = 1"""


TITLE_KEY_T = _title_key('t.title')

RECORDS_CTES = f"""
rows_u AS (SELECT DISTINCT ON (source_file, row_no) source_file, row_no, id, title FROM meta_rows),
tok AS (
  SELECT source_file, row_no, title,
         list_filter(regexp_split_to_array(id, '{WS}+'), lambda x: x <> '') AS tokens
  FROM rows_u),
keyed AS (SELECT *, list_filter(tokens, lambda x: starts_with(x, 'omid:')) AS keys FROM tok),
records AS (
  SELECT source_file, row_no, substr(keys[-1], 6) AS omid,
         list_filter(tokens, lambda x: NOT starts_with(x, 'omid:')) AS others, title
  FROM keyed WHERE len(keys) > 0 AND substr(keys[-1], 6) <> ''),
parsed AS (
  SELECT source_file, row_no, omid, pos::INT AS pos, token,
         CASE WHEN strpos(token, ':') > 0 THEN substr(token, 1, strpos(token, ':') - 1) END AS scheme,
         CASE WHEN strpos(token, ':') > 0 THEN substr(token, strpos(token, ':') + 1) END AS literal,
         strpos(token, ':') > 0 AS ok
  FROM (SELECT source_file, row_no, omid, unnest(others) AS token,
               unnest(range(1, len(others) + 1)) AS pos FROM records)),
resources AS (
  SELECT '{B}' || {_esc('omid')} AS br_iri, omid,
         arg_max(title, {{'f': source_file, 'r': row_no}}) FILTER (WHERE title IS NOT NULL AND title <> '')
           AS raw_title,
         count(*) AS n_records
  FROM records GROUP BY omid),
titles AS (
  SELECT *, CASE WHEN raw_title IS NULL OR regexp_full_match(raw_title, '{WS}*') THEN 'Untitled'
                 ELSE raw_title END AS title,
         (raw_title IS NULL OR regexp_full_match(raw_title, '{WS}*')) AS title_defaulted
  FROM resources),
links AS (
  SELECT DISTINCT '{B}' || {_esc('omid')} AS br_iri, '{B}id/' || {_esc('literal')} AS id_iri,
         scheme, literal, 'input' AS origin
  FROM parsed WHERE ok)"""

ENRICH_CTES = f"""
cw AS (SELECT * FROM id_crosswalk
       WHERE from_key IS NOT NULL AND to_literal IS NOT NULL AND to_literal <> ''),
held0 AS (SELECT DISTINCT br_iri, coalesce({_cls('scheme')}, scheme) AS cls FROM links),
t_cand AS (
  SELECT t.br_iri, coalesce({_cls('c.to_scheme')}, c.to_scheme) AS cls, c.to_scheme, c.to_literal, c.priority
  FROM titles t JOIN cw c
    ON c.from_scheme = 'title' AND c.from_key = {TITLE_KEY_T}
  WHERE NOT t.title_defaulted),
t_ok AS (SELECT * FROM t_cand c WHERE NOT EXISTS
         (SELECT 1 FROM held0 h WHERE h.br_iri = c.br_iri AND h.cls = c.cls)),
by_title AS ({_pick('t_ok')}),
held1 AS (SELECT * FROM links UNION ALL SELECT * FROM by_title),
held1c AS (SELECT DISTINCT br_iri, coalesce({_cls('scheme')}, scheme) AS cls FROM held1),
i_cand AS (
  SELECT h.br_iri, coalesce({_cls('c.to_scheme')}, c.to_scheme) AS cls, c.to_scheme, c.to_literal, c.priority
  FROM held1 h JOIN cw c ON c.from_scheme = h.scheme AND c.from_key = h.literal AND c.from_scheme <> 'title'),
i_ok AS (SELECT * FROM i_cand c WHERE NOT EXISTS
         (SELECT 1 FROM held1c h WHERE h.br_iri = c.br_iri AND h.cls = c.cls)),
by_id AS ({_pick('i_ok')}),
enriched AS (SELECT * FROM held1 UNION ALL SELECT * FROM by_id),
{_flags('flags_before', 'links')},
{_flags('flags_after', 'enriched')},
incomplete AS (SELECT * FROM flags_after
               WHERE NOT (has_doi AND has_issn AND has_wikidata AND has_openalex))"""


def _triples_cte(labels: bool = False) -> str:
    label = (
        f"UNION ALL SELECT id_iri, '{RDFS_LABEL}', 'identifier ' || literal, false, '{XSD_STRING}' FROM enriched"
        if labels
        else ""
    )
    return f"""
triples AS (
  SELECT DISTINCT * FROM (
    SELECT br_iri AS subject, '{RDF_TYPE}' AS predicate, '{EXPRESSION_CLASS}' AS object, true AS is_iri,
           NULL::VARCHAR AS datatype FROM titles
    UNION ALL SELECT br_iri, '{DCT_TITLE}', title, false, '{XSD_STRING}' FROM titles
    UNION ALL SELECT br_iri, '{HAS_IDENTIFIER}', id_iri, true, NULL FROM enriched
    UNION ALL SELECT id_iri, '{RDF_TYPE}', '{IDENTIFIER_CLASS}', true, NULL FROM enriched
    UNION ALL SELECT id_iri, '{USES_SCHEME}', '{DATACITE}' || {_esc('scheme')}, true, NULL FROM enriched
    UNION ALL SELECT id_iri, '{HAS_LITERAL}', literal, false, '{XSD_STRING}' FROM enriched
    {label}))"""


BUILD = "WITH " + RECORDS_CTES
ENRICHED = BUILD + "," + ENRICH_CTES
WITH_TRIPLES = ENRICHED + "," + _triples_cte()

ROW_SELECT_SQL = """
SELECT DISTINCT ON (source_file, row_no) source_file, row_no, id, title
FROM meta_rows WHERE id IS NOT NULL AND id <> ''"""

ID_TOKENS_SQL = BUILD + """
SELECT source_file, row_no, pos::INT AS pos, token FROM (
  SELECT source_file, row_no, unnest(tokens) AS token, unnest(range(1, len(tokens) + 1)) AS pos FROM tok)"""

RECORD_EXTRACT_SQL = BUILD + " SELECT source_file, row_no, omid, others, title FROM records"

SUPERSEDED_KEYS_SQL = BUILD + """
SELECT DISTINCT source_file, row_no, substr(k, 6) AS old_omid, omid FROM (
  SELECT r.source_file, r.row_no, r.omid, unnest(kk.keys[1:len(kk.keys) - 1]) AS k
  FROM records r JOIN keyed kk USING (source_file, row_no))
WHERE substr(k, 6) <> ''"""

IDENTIFIER_PARSE_SQL = BUILD + " SELECT source_file, row_no, pos, token, scheme, literal, ok FROM parsed"

RESOURCE_BUILD_SQL = BUILD + " SELECT br_iri, omid, raw_title, n_records FROM resources"

TITLE_DEFAULT_SQL = BUILD + " SELECT br_iri, title, title_defaulted FROM titles"

IDENTIFIER_LINK_SQL = BUILD + " SELECT * FROM links"

IDENTIFIER_BUILD_SQL = BUILD + """
SELECT any_value(id_iri) AS id_iri, scheme, literal, count(DISTINCT br_iri) AS n_resources
FROM links GROUP BY scheme, literal"""

SCHEME_CLASSIFY_SQL = BUILD + f"""
SELECT s.scheme, {_cls('s.scheme')} AS class, count(l.br_iri) AS n_links
FROM (SELECT DISTINCT scheme FROM parsed WHERE ok) s LEFT JOIN links l ON l.scheme = s.scheme
GROUP BY s.scheme"""

SCHEME_FLAGS_SQL = ENRICHED + " SELECT * FROM flags_before"

ENRICH_BY_TITLE_SQL = ENRICHED + " SELECT * FROM by_title"

ENRICH_BY_IDENTIFIER_SQL = ENRICHED + " SELECT * FROM by_id"

ENRICHED_LINKS_SQL = ENRICHED + " SELECT * FROM enriched"

INCOMPLETE_FILTER_SQL = ENRICHED + " SELECT * FROM incomplete"

MISSING = (
    "list_filter([CASE WHEN NOT has_doi THEN 'doi' END, CASE WHEN NOT has_issn THEN 'issn' END, "
    "CASE WHEN NOT has_wikidata THEN 'wikidata' END, CASE WHEN NOT has_openalex THEN 'openalex' END], "
    "lambda x: x IS NOT NULL)"
)

INCOMPLETE_RESOURCES_SQL = ENRICHED + f"""
SELECT i.br_iri, t.omid, t.title, {MISSING} AS missing, len({MISSING})::INT AS n_missing
FROM incomplete i JOIN titles t USING (br_iri)"""

GRAPH_TRIPLES_SQL = WITH_TRIPLES + " SELECT * FROM triples"

GRAPH_TRIPLES_LABELLED_SQL = ENRICHED + "," + _triples_cte(labels=True) + " SELECT * FROM triples"

TRIPLE_MATCH_SQL = f"SELECT DISTINCT * FROM prior_triples WHERE predicate = '{CITES}'"

GRAPH_UNION_SQL = WITH_TRIPLES + """
SELECT * FROM triples UNION SELECT subject, predicate, object, is_iri, datatype FROM prior_triples"""

INCOMPLETE_SUBGRAPH_SQL = WITH_TRIPLES + """,
g AS (SELECT * FROM triples UNION SELECT subject, predicate, object, is_iri, datatype FROM prior_triples)
SELECT DISTINCT g.* FROM g
WHERE g.subject IN (SELECT br_iri FROM incomplete)
   OR (g.is_iri AND g.object IN (SELECT br_iri FROM incomplete))"""

ERRORS = """
errors AS (SELECT 'build' AS stage, source_file, row_no, pos, token AS item, 'missing_colon' AS reason
           FROM parsed WHERE NOT ok)"""

ERROR_COLLECT_SQL = BUILD + "," + ERRORS + " SELECT * FROM errors"

ERROR_SAMPLE_SQL = BUILD + "," + ERRORS + " SELECT * FROM errors ORDER BY source_file, row_no, pos LIMIT 5"

MALFORMED_TOKEN_REPORT_SQL = BUILD + "," + ERRORS + """
SELECT item, count(*) AS n_occurrences, count(DISTINCT (source_file, row_no)) AS n_records,
       count(DISTINCT source_file) AS n_files, min(source_file) AS first_file
FROM errors GROUP BY item"""

SCHEME_HISTOGRAM_SQL = BUILD + f"""
SELECT scheme, {_cls('scheme')} AS class, count(*) AS n_tokens,
       count(DISTINCT (source_file, row_no)) AS n_records, count(DISTINCT literal) AS n_distinct_literals
FROM parsed WHERE ok GROUP BY scheme"""

RUN_SUMMARY_SQL = WITH_TRIPLES + "," + ERRORS + """
SELECT (SELECT count(*) FROM records) AS created_br,
       (SELECT count(*) FROM resources) AS n_resources,
       (SELECT count(*) FROM errors) AS n_errors,
       (SELECT count(*) FROM titles WHERE title_defaulted) AS titles_defaulted,
       (SELECT count(*) FROM links) AS links_input,
       (SELECT count(*) FROM enriched WHERE origin = 'enriched') AS new_ids,
       (SELECT count(*) FROM flags_before WHERE has_doi AND has_issn AND has_wikidata AND has_openalex)
         AS complete_before,
       (SELECT count(*) FROM flags_after WHERE has_doi AND has_issn AND has_wikidata AND has_openalex)
         AS complete_after,
       (SELECT count(*) FROM incomplete) AS incomplete_after,
       (SELECT count(*) FROM triples) AS n_triples"""

RECORD_LIMIT_SQL = BUILD + """
SELECT source_file, row_no, omid, others, title FROM records ORDER BY source_file, row_no LIMIT 1000"""

SHARED_IDENTIFIERS_SQL = ENRICHED + """
SELECT scheme, literal, count(DISTINCT br_iri) AS n_resources, list_sort(list(DISTINCT br_iri)) AS resources,
       count(*) FILTER (WHERE origin = 'enriched') AS n_enriched
FROM enriched GROUP BY scheme, literal HAVING count(DISTINCT br_iri) >= 2"""

TOP_SHARED_IDENTIFIERS_SQL = BUILD + f"""
SELECT class, rnk::INT AS rank, scheme, literal, n_resources FROM (
  SELECT *, row_number() OVER (PARTITION BY class ORDER BY n_resources DESC, scheme, literal) AS rnk FROM (
    SELECT scheme, literal, coalesce({_cls('scheme')}, 'other') AS class, count(DISTINCT br_iri) AS n_resources
    FROM links GROUP BY scheme, literal))
WHERE rnk <= 10"""

LITERAL_COLLISIONS_SQL = ENRICHED + """
SELECT id_iri, list_sort(list(DISTINCT scheme)) AS schemes, count(DISTINCT (scheme, literal)) AS n_pairs,
       count(DISTINCT br_iri) AS n_resources
FROM enriched GROUP BY id_iri HAVING count(DISTINCT (scheme, literal)) >= 2"""

REPEATED_OMID_REPORT_SQL = BUILD + """
SELECT r.omid, count(*) AS n_records, count(DISTINCT source_file) AS n_files,
       arg_min_null(title, {'f': source_file, 'r': row_no}) AS first_title,
       arg_max_null(title, {'f': source_file, 'r': row_no}) AS last_title,
       count(DISTINCT title) >= 2 AS titles_differ,
       coalesce(any_value(t.n), 0) AS n_tokens_union
FROM records r LEFT JOIN (SELECT omid, count(DISTINCT token) AS n FROM parsed WHERE ok GROUP BY omid) t
  ON t.omid = r.omid
GROUP BY r.omid HAVING count(*) >= 2"""

TITLE_DUPLICATE_CANDIDATES_SQL = BUILD + f"""
SELECT {_title_key('title')} AS title_key, count(*) AS n_resources, min(br_iri) AS sample_iri
FROM titles WHERE NOT title_defaulted GROUP BY 1 HAVING count(*) >= 2"""

DOI_CASE_VARIANTS_SQL = ENRICHED + f""",
doi_links AS (SELECT br_iri, literal AS doi FROM enriched WHERE {_cls('scheme')} = 'doi'),
sp AS (SELECT DISTINCT doi FROM (
         SELECT doi FROM doi_links
         UNION ALL SELECT to_literal FROM id_crosswalk WHERE {_cls('to_scheme')} = 'doi'
         UNION ALL SELECT from_key FROM id_crosswalk WHERE from_scheme = 'doi')
       WHERE doi IS NOT NULL AND doi <> ''),
g AS (SELECT lower(doi) AS doi_key, list_sort(list(doi)) AS variants FROM sp GROUP BY 1 HAVING count(*) >= 2)
SELECT g.doi_key, g.variants,
       (SELECT count(DISTINCT br_iri) FROM doi_links d WHERE lower(d.doi) = g.doi_key) AS n_resources
FROM g"""

VENUE_COMPLETENESS_SQL = ENRICHED + f"""
SELECT e.literal AS issn, count(DISTINCT e.br_iri) AS n_resources,
       count(DISTINCT e.br_iri) FILTER (WHERE f.has_doi AND f.has_issn AND f.has_wikidata AND f.has_openalex)
         AS n_complete,
       n_complete / n_resources AS share_complete
FROM enriched e JOIN flags_after f USING (br_iri)
WHERE {_cls('e.scheme')} = 'issn' GROUP BY e.literal"""

COMPLETENESS_BY_SCHEME_SQL = ENRICHED + """
SELECT class, held_before, held_after, held_after - held_before AS added,
       held_after / (SELECT count(*) FROM resources) AS share_after FROM (
SELECT c AS class,
       (SELECT count(*) FROM flags_before WHERE CASE c WHEN 'doi' THEN has_doi WHEN 'issn' THEN has_issn
          WHEN 'wikidata' THEN has_wikidata ELSE has_openalex END) AS held_before,
       (SELECT count(*) FROM flags_after WHERE CASE c WHEN 'doi' THEN has_doi WHEN 'issn' THEN has_issn
          WHEN 'wikidata' THEN has_wikidata ELSE has_openalex END) AS held_after
FROM (VALUES ('doi'), ('issn'), ('wikidata'), ('openalex')) v(c))"""

COMPLETENESS_BY_SOURCE_FILE_SQL = ENRICHED + """
SELECT r.source_file, count(*) AS n_records, count(DISTINCT r.omid) AS n_resources,
       count(DISTINCT r.omid) FILTER (WHERE i.br_iri IS NOT NULL) AS n_incomplete,
       count(DISTINCT r.omid) FILTER (WHERE t.title_defaulted) AS n_defaulted
FROM records r JOIN titles t ON t.omid = r.omid LEFT JOIN incomplete i ON i.br_iri = t.br_iri
GROUP BY r.source_file"""

ENRICHMENT_DELTA_SQL = ENRICHED + f""",
found AS (SELECT br_iri, scheme, true AS t FROM by_title UNION ALL SELECT br_iri, scheme, false FROM by_id)
SELECT f.br_iri, list_sort(list(DISTINCT coalesce({_cls('f.scheme')}, f.scheme))) AS gained, bool_or(f.t) AS by_title,
       any_value(b.has_doi AND b.has_issn AND b.has_wikidata AND b.has_openalex) AS complete_before,
       any_value(a.has_doi AND a.has_issn AND a.has_wikidata AND a.has_openalex) AS complete_after
FROM found f JOIN flags_before b USING (br_iri) JOIN flags_after a USING (br_iri)
GROUP BY f.br_iri"""

MISSING_PATTERN_COUNTS_SQL = ENRICHED + f"""
SELECT array_to_string({MISSING}, ',') AS missing_key, count(*) AS n_resources,
       count(*) / (SELECT count(*) FROM resources) AS share
FROM incomplete GROUP BY 1"""

REDELIVERED_ROWS_SQL = """
SELECT source_file, row_no, count(*) AS n_copies,
       count(DISTINCT (id, title, author, pub_date, venue, type, publisher)) = 1 AS identical
FROM meta_rows GROUP BY source_file, row_no HAVING count(*) >= 2"""

CROSSWALK_BEST_CANDIDATE_SQL = """
SELECT from_scheme, from_key, to_scheme,
       arg_min(to_literal, {'n': priority IS NULL, 'p': priority, 'l': to_literal}) AS to_literal,
       arg_min(priority, {'n': priority IS NULL, 'p': priority, 'l': to_literal}) AS priority,
       count(*) AS n_answers, count(DISTINCT to_literal) AS n_distinct
FROM id_crosswalk WHERE from_key IS NOT NULL AND to_literal IS NOT NULL AND to_literal <> ''
GROUP BY from_scheme, from_key, to_scheme"""

CROSSWALK_CONFLICTS_SQL = """
WITH a AS (SELECT * FROM id_crosswalk WHERE from_key IS NOT NULL AND to_literal IS NOT NULL AND to_literal <> ''),
top AS (SELECT from_scheme, from_key, to_scheme, min(priority) AS top FROM a GROUP BY ALL)
SELECT a.from_scheme, a.from_key, a.to_scheme, any_value(t.top) AS priority,
       list_sort(list(DISTINCT a.to_literal)) AS literals, count(DISTINCT a.to_literal)::INT AS n_tied
FROM a JOIN top t ON a.from_scheme = t.from_scheme AND a.from_key = t.from_key AND a.to_scheme = t.to_scheme
WHERE a.priority IS NOT DISTINCT FROM t.top
GROUP BY a.from_scheme, a.from_key, a.to_scheme HAVING count(DISTINCT a.to_literal) >= 2"""

CROSSWALK_COVERAGE_SQL = BUILD + f""",
reach AS (SELECT DISTINCT 'title' AS s, {_title_key('title')} AS k FROM titles WHERE NOT title_defaulted
          UNION SELECT scheme, literal FROM links WHERE scheme <> 'title')
SELECT c.from_scheme, count(DISTINCT c.from_key) AS n_keys,
       count(DISTINCT c.from_key) FILTER (WHERE r.k IS NOT NULL) AS n_reachable, count(*) AS n_rows
FROM id_crosswalk c LEFT JOIN reach r ON r.s = c.from_scheme AND r.k = c.from_key
WHERE c.from_key IS NOT NULL GROUP BY c.from_scheme"""

CROSSWALK_LATEST_ANSWERS_SQL = """
SELECT fetch_id, from_scheme, from_key, to_scheme, to_literal, priority, service,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY service, from_scheme, from_key, to_scheme
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM id_crosswalk)
WHERE rn = 1"""

CITES_CTE = f"""
cites AS (SELECT DISTINCT subject AS citing_iri, object AS cited_iri FROM prior_triples
          WHERE predicate = '{CITES}' AND is_iri)"""

CITATION_COUNTS_SQL = BUILD + "," + CITES_CTE + """
SELECT cited_iri, count(*) AS n_citing, cited_iri IN (SELECT br_iri FROM resources) AS in_records
FROM cites GROUP BY cited_iri"""

CITATIONS_INTO_INCOMPLETE_SQL = ENRICHED + "," + CITES_CTE + f"""
SELECT c.citing_iri, c.cited_iri, {MISSING} AS missing
FROM cites c JOIN incomplete i ON i.br_iri = c.cited_iri"""

PROVENANCE_LATEST_SQL = """
WITH h AS (SELECT DISTINCT * FROM prov_history)
SELECT entity_iri, arg_max(snapshot_no, snapshot_no) AS snapshot_no, arg_max(change, snapshot_no) AS change,
       arg_max(agent, snapshot_no) AS agent, arg_max(generated_at, snapshot_no) AT TIME ZONE 'UTC' AS generated_at,
       count(DISTINCT snapshot_no) AS n_snapshots
FROM h GROUP BY entity_iri"""

PROVENANCE_AUDIT_SQL = """
WITH h AS (SELECT DISTINCT * FROM prov_history),
s AS (SELECT *, lag(generated_at) OVER (PARTITION BY entity_iri ORDER BY snapshot_no) AS prev_at FROM h),
p AS (
  SELECT entity_iri, count(*) AS n_snapshots,
         NOT (min(snapshot_no) = 1 AND max(snapshot_no) = count(*) AND count(DISTINCT snapshot_no) = count(*)) AS gap,
         bool_or(CASE WHEN snapshot_no = 1 THEN change <> 'created' ELSE change <> 'modified' END) AS bad_label,
         coalesce(bool_or(generated_at < prev_at), false) AS time_back
  FROM s GROUP BY entity_iri)
SELECT entity_iri, gap, bad_label, time_back, n_snapshots FROM p WHERE gap OR bad_label OR time_back"""

SNAPSHOT_ACTIVITY_BY_AGENT_SQL = """
WITH h AS (SELECT DISTINCT * FROM prov_history)
SELECT agent, strftime(generated_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) FILTER (WHERE change = 'created') AS n_created,
       count(*) FILTER (WHERE change = 'modified') AS n_modified,
       count(DISTINCT entity_iri) AS n_entities
FROM h GROUP BY 1, 2"""

LEDGER_CTE = f"""
ledger AS (SELECT DISTINCT regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') AS source_file FROM ingest_ledger
           WHERE regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') <> ''),
cand AS (SELECT path AS source_file, size_bytes, modified_at FROM file_listing WHERE lower(path) LIKE '%.csv')"""

LEDGER_READ_SQL = "WITH " + LEDGER_CTE + " SELECT source_file FROM ledger"

LEDGER_SKIP_SQL = "WITH " + LEDGER_CTE + """
SELECT source_file, modified_at AT TIME ZONE 'UTC' AS modified_at FROM cand
WHERE source_file NOT IN (SELECT source_file FROM ledger)"""

LEDGER_ORPHANS_SQL = "WITH " + LEDGER_CTE + """
SELECT l.source_file,
       (SELECT count(*) FROM file_listing f
        WHERE split_part(f.path, '/', -1) = split_part(l.source_file, '/', -1)) AS basename_matches
FROM ledger l WHERE l.source_file NOT IN (SELECT path FROM file_listing)"""

FOLDER_MONTH = "nullif(regexp_extract(source_file, '(?:^|/)dump-(\\d{4}-\\d{2})(?:/|$)', 1), '')"

LATE_FILE_ARRIVALS_SQL = "WITH " + LEDGER_CTE + f""",
m AS (SELECT *, {FOLDER_MONTH} AS folder_month FROM cand)
SELECT source_file, folder_month, modified_at AT TIME ZONE 'UTC' AS modified_at,
       ((year(modified_at AT TIME ZONE 'UTC') * 12 + month(modified_at AT TIME ZONE 'UTC'))
        - (CAST(left(folder_month, 4) AS INT) * 12 + CAST(right(folder_month, 2) AS INT)))::INT AS months_late
FROM m WHERE folder_month IS NOT NULL AND months_late >= 1"""

INGEST_BACKLOG_BY_MONTH_SQL = "WITH " + LEDGER_CTE + f"""
SELECT coalesce({FOLDER_MONTH}, 'none') AS month, count(*) AS n_files,
       count(*) FILTER (WHERE source_file IN (SELECT source_file FROM ledger)) AS n_processed,
       count(*) FILTER (WHERE source_file NOT IN (SELECT source_file FROM ledger)) AS n_pending,
       coalesce(sum(size_bytes) FILTER (WHERE source_file NOT IN (SELECT source_file FROM ledger)), 0)::BIGINT
         AS bytes_pending
FROM cand GROUP BY 1"""

FILE_LIMIT_SQL = "WITH " + LEDGER_CTE + " SELECT source_file FROM cand ORDER BY source_file LIMIT 25"


# growing the graph -------------------------------------------------------------

NEW_PAIRS = """,
newp AS (SELECT DISTINCT scheme, literal FROM enriched e
         WHERE origin = 'enriched'
           AND NOT EXISTS (SELECT 1 FROM links l WHERE l.scheme = e.scheme AND l.literal = e.literal))"""

IDENTIFIER_SEQUENCE_SQL = ENRICHED + NEW_PAIRS + f""",
st AS (SELECT coalesce(max(substr(id_iri, {len(B) + 4})::HUGEINT), 0) AS s FROM links
       WHERE starts_with(id_iri, '{B}id/') AND regexp_full_match(substr(id_iri, {len(B) + 4}), '[0-9]+')),
num AS (SELECT scheme, literal,
               (st.s + row_number() OVER (ORDER BY substr(md5(scheme || ':' || literal), 1, 2), scheme, literal))::BIGINT
                 AS seq_no
        FROM newp, st)
SELECT scheme, literal, seq_no, '{B}id/' || seq_no::VARCHAR AS id_iri FROM num"""

# Found identifiers move to their numbers; one that shares its literal only keeps a node of its own.
GRAPH_TRIPLES_NUMBERED_SQL = (
    IDENTIFIER_SEQUENCE_SQL[: IDENTIFIER_SEQUENCE_SQL.rindex("SELECT scheme, literal, seq_no")].rstrip()
    + f""",
numbered AS (SELECT e.br_iri, CASE WHEN n.seq_no IS NULL THEN e.id_iri ELSE '{B}id/' || n.seq_no::VARCHAR END AS id_iri,
                    e.scheme, e.literal FROM enriched e LEFT JOIN num n USING (scheme, literal)),"""
    + _triples_cte().replace("FROM enriched", "FROM numbered")
    + " SELECT * FROM triples"
)

# The earlier graph's resources and links, merged with the new ones.
EXTENDED_CTES = f""",
p_res AS (SELECT DISTINCT subject AS br_iri FROM prior_triples
          WHERE predicate = '{RDF_TYPE}' AND object = '{EXPRESSION_CLASS}'),
p_title AS (SELECT subject AS br_iri, min(object) AS prior_title FROM prior_triples
            WHERE predicate = '{DCT_TITLE}' AND NOT is_iri GROUP BY subject),
p_edge AS (SELECT DISTINCT subject AS br_iri, object AS id_iri FROM prior_triples
           WHERE predicate = '{HAS_IDENTIFIER}' AND is_iri AND subject IN (SELECT br_iri FROM p_res)),
p_scheme AS (SELECT subject AS id_iri, substr(object, {len(DATACITE) + 1}) AS scheme FROM prior_triples
             WHERE predicate = '{USES_SCHEME}' AND starts_with(object, '{DATACITE}')),
p_lit AS (SELECT subject AS id_iri, object AS literal FROM prior_triples
          WHERE predicate = '{HAS_LITERAL}' AND NOT is_iri),
p_node AS (SELECT DISTINCT s.id_iri, s.scheme, l.literal FROM p_scheme s JOIN p_lit l USING (id_iri)),
p_links AS (SELECT e.br_iri, e.id_iri, n.scheme, n.literal, 'input' AS origin
            FROM p_edge e JOIN p_node n USING (id_iri)),
xresources AS (
  SELECT coalesce(p.br_iri, r.br_iri) AS br_iri, r.omid,
         coalesce(r.raw_title, pt.prior_title) AS raw_title,
         CASE WHEN p.br_iri IS NOT NULL AND r.br_iri IS NOT NULL THEN 'both'
              WHEN r.br_iri IS NOT NULL THEN 'new' ELSE 'prior' END AS source
  FROM p_res p FULL JOIN resources r ON r.br_iri = p.br_iri
  LEFT JOIN p_title pt ON pt.br_iri = coalesce(p.br_iri, r.br_iri)),
xtitles AS (
  SELECT *, CASE WHEN raw_title IS NULL OR regexp_full_match(raw_title, '{WS}*') THEN 'Untitled'
                 ELSE raw_title END AS title,
         (raw_title IS NULL OR regexp_full_match(raw_title, '{WS}*')) AS title_defaulted
  FROM xresources),
xlinks AS (
  SELECT br_iri, min(id_iri) AS id_iri, scheme, literal, max(origin) AS origin
  FROM (SELECT * FROM p_links UNION ALL SELECT * FROM links)
  GROUP BY br_iri, scheme, literal)"""


def _on_extended(ctes: str) -> str:
    return (
        ctes.replace("FROM links", "FROM xlinks")
        .replace("FROM titles", "FROM xtitles")
        .replace("FROM resources r", "FROM xresources r")
    )


EXTENDED = BUILD + EXTENDED_CTES + "," + _on_extended(ENRICH_CTES)

PRIOR_GRAPH_EXTEND_SQL = EXTENDED + """
SELECT t.br_iri, t.title, t.title_defaulted, t.source,
       (SELECT count(*) FROM enriched e WHERE e.br_iri = t.br_iri) AS n_links,
       (f.has_doi AND f.has_issn AND f.has_wikidata AND f.has_openalex) AS complete
FROM xtitles t JOIN flags_after f USING (br_iri)"""

BUILT = ", ".join(f"'{p}'" for p in (RDF_TYPE, DCT_TITLE, HAS_IDENTIFIER, USES_SCHEME, HAS_LITERAL))

GRAPH_DIFF_CTES = EXTENDED + "," + _on_extended(_triples_cte()) + f""",
after_g AS (SELECT * FROM triples
            UNION SELECT subject, predicate, object, is_iri, datatype FROM prior_triples
                  WHERE predicate NOT IN ({BUILT})),
before_g AS (SELECT DISTINCT subject, predicate, object, is_iri, datatype FROM prior_triples),
diff AS (
  (SELECT *, 'added' AS change FROM (SELECT * FROM after_g EXCEPT SELECT * FROM before_g))
  UNION ALL
  (SELECT *, 'removed' AS change FROM (SELECT * FROM before_g EXCEPT SELECT * FROM after_g)))"""

GRAPH_DIFF_SQL = GRAPH_DIFF_CTES + " SELECT * FROM diff"

PROVENANCE_SNAPSHOTS_SQL = GRAPH_DIFF_CTES + """,
ents AS (SELECT DISTINCT subject AS entity_iri FROM diff),
last_no AS (SELECT entity_iri, max(snapshot_no) AS n FROM prov_history GROUP BY entity_iri)
SELECT e.entity_iri,
       (CASE WHEN e.entity_iri IN (SELECT subject FROM prior_triples) THEN coalesce(l.n, 0) + 1 ELSE 1 END)::INT
         AS snapshot_no,
       CASE WHEN e.entity_iri IN (SELECT subject FROM prior_triples) THEN 'modified' ELSE 'created' END AS change,
       'EnricherSupport' AS agent, TIMESTAMP '2026-07-01 00:00:00' AS generated_at
FROM ents e LEFT JOIN last_no l USING (entity_iri)"""

# Merging the later folders into tables of the earlier ones must give the
# whole-table result.
RESOURCES_UPSERT_SQL = RESOURCE_BUILD_SQL

GRAPH_TABLES_EXPORT_SQL = ENRICHED + "," + ERRORS + """
SELECT 'resources' AS table_name, count(*) AS n_rows FROM titles
UNION ALL SELECT 'links', count(*) FROM enriched
UNION ALL SELECT 'identifiers', count(*) FROM (SELECT DISTINCT scheme, literal FROM enriched)
UNION ALL SELECT 'errors', count(*) FROM errors"""

ENRICHED_TURTLE_EXPORT_SQL = GRAPH_TRIPLES_SQL

ENRICHED_CSV_EXPORT_SQL = ENRICHED + f""",
told AS (
  SELECT r.omid, """ + ", ".join(
    f"arg_max({c}, {{'f': source_file, 'r': row_no}}) FILTER (WHERE {c} <> '') AS {c}"
    for c in ("author", "pub_date", "venue", "type", "publisher")
) + f"""
  FROM records r JOIN (SELECT DISTINCT ON (source_file, row_no) * EXCLUDE (id, title) FROM meta_rows) m USING (source_file, row_no)
  GROUP BY r.omid),
tokens AS (
  SELECT br_iri, string_agg(scheme || ':' || literal, ' ' ORDER BY scheme || ':' || literal) AS ids FROM enriched
  WHERE NOT regexp_matches(scheme || literal, '{WS}') AND NOT contains(scheme, ':') AND scheme <> 'omid' GROUP BY br_iri)
SELECT 'omid:' || t.omid || coalesce(' ' || ids, '') AS id, CASE WHEN NOT title_defaulted THEN title END AS title,
       author, pub_date, venue, type, publisher
FROM titles t JOIN told USING (omid) LEFT JOIN tokens USING (br_iri)"""

INCOMPLETE_TURTLE_EXPORT_SQL = WITH_TRIPLES + """,
g AS (SELECT * FROM triples UNION SELECT subject, predicate, object, is_iri, datatype FROM prior_triples),
sub AS (SELECT DISTINCT g.* FROM g
        WHERE g.subject IN (SELECT br_iri FROM incomplete)
           OR (g.is_iri AND g.object IN (SELECT br_iri FROM incomplete)))
SELECT count(*) > 0 AS written, count(*) AS n_triples, count(DISTINCT subject) AS n_subjects FROM sub"""

# The shape of a stored graph.
GRAPH_SHAPE_CHECK_SQL = f"""
WITH g AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o, is_iri AS i FROM prior_triples),
res AS (SELECT s FROM g WHERE i AND p = '{RDF_TYPE}' AND o = '{EXPRESSION_CLASS}'),
idn AS (SELECT s FROM g WHERE i AND p = '{RDF_TYPE}' AND o = '{IDENTIFIER_CLASS}'),
named AS (SELECT s, count(DISTINCT o) AS n FROM g
          WHERE NOT i AND p = '{DCT_TITLE}' AND NOT regexp_full_match(o, '{WS}*') GROUP BY s)
SELECT s AS node_iri, 'no_title' AS problem FROM res WHERE s NOT IN (SELECT s FROM named)
UNION ALL SELECT s, 'several_titles' FROM res WHERE s IN (SELECT s FROM named WHERE n > 1)
UNION ALL SELECT s, 'no_scheme' FROM idn WHERE s NOT IN (SELECT s FROM g WHERE i AND p = '{USES_SCHEME}')
UNION ALL SELECT s, 'no_literal' FROM idn WHERE s NOT IN (SELECT s FROM g WHERE NOT i AND p = '{HAS_LITERAL}')
UNION ALL SELECT DISTINCT s, 'no_type' FROM g WHERE i AND p = '{HAS_IDENTIFIER}' AND s NOT IN (SELECT s FROM res)
UNION ALL SELECT DISTINCT o, 'missing_identifier' FROM g
          WHERE i AND p = '{HAS_IDENTIFIER}' AND o NOT IN (SELECT s FROM idn)"""

# Resources that share a publication's identifier become one.
DUPLICATE_MERGE_SQL = BUILD.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
k AS (SELECT DISTINCT br_iri, {_cls('scheme')} AS cls, lower(literal) AS v FROM links
      WHERE literal <> '' AND {_cls('scheme')} IN ('doi', 'wikidata', 'openalex')),
reach AS (SELECT br_iri AS a, br_iri AS b FROM titles
          UNION SELECT r.a, y.br_iri FROM reach r JOIN k x ON x.br_iri = r.b JOIN k y ON y.cls = x.cls AND y.v = x.v),
kept AS (SELECT a AS br_iri, min(b) AS kept_iri FROM reach GROUP BY a),
mtitles AS (SELECT kept_iri AS br_iri,
                   coalesce(arg_min(title, br_iri) FILTER (WHERE NOT title_defaulted), 'Untitled') AS title
            FROM titles JOIN kept USING (br_iri) GROUP BY kept_iri),
enriched AS (SELECT k.kept_iri AS br_iri, l.id_iri, l.scheme, l.literal FROM links l JOIN kept k USING (br_iri)),
{_triples_cte().replace('FROM titles', 'FROM mtitles')}
SELECT * FROM triples
UNION SELECT coalesce(s.kept_iri, p.subject), p.predicate, coalesce(o.kept_iri, p.object), p.is_iri, p.datatype
FROM prior_triples p LEFT JOIN kept s ON s.br_iri = p.subject LEFT JOIN kept o ON o.br_iri = p.object
WHERE p.predicate = '{CITES}' AND p.is_iri"""

# Enrichment with the answers of an earlier time, then again for what that left incomplete.
_EARLIER = ENRICH_CTES.replace("FROM id_crosswalk", "FROM id_crosswalk_then")
_RETRY = ENRICH_CTES
for _name in ("cw", "held0", "t_cand", "t_ok", "by_title", "held1c", "held1", "i_cand", "i_ok", "by_id"):
    _RETRY = re.sub(rf"\b{_name}\b", f"re_{_name}", _RETRY)
_RETRY = _RETRY[: _RETRY.index("enriched AS")].rstrip().rstrip(",")
_RETRY = _RETRY.replace("FROM links", "FROM re_links").replace("FROM titles", "FROM re_titles")
INCOMPLETE_RETRY_SQL = BUILD + f""",
id_crosswalk_then AS (SELECT * FROM id_crosswalk WHERE fetched_at < TIMESTAMP '2025-07-01 00:00:00'),
{_EARLIER},
re_links AS (SELECT * FROM enriched WHERE br_iri IN (SELECT br_iri FROM incomplete)),
re_titles AS (SELECT * FROM titles WHERE br_iri IN (SELECT br_iri FROM incomplete)),
{_RETRY},
gained AS (SELECT br_iri, {_cls('scheme')} AS cls FROM (SELECT * FROM re_by_title UNION ALL SELECT * FROM re_by_id)),
per AS (SELECT i.br_iri, {MISSING} AS missing_before, coalesce(g.classes, []) AS classes, coalesce(g.n, 0) AS n_new
        FROM incomplete i LEFT JOIN (SELECT br_iri, list(cls) AS classes, count(*) AS n FROM gained GROUP BY br_iri) g
          USING (br_iri))
SELECT br_iri, missing_before, list_filter(missing_before, lambda x: NOT coalesce(list_contains(classes, x), false)) AS missing_after,
       n_new, len(missing_after) = 0 AS complete
FROM per"""

# What free-text columns name in brackets: the text before the last "[" and what stands in it.
_CLOSING = rf"(?s)^(.*)\[([^\[]*)\]{WS}*$"


def _bracketed(expr: str, scheme: str) -> str:
    tokens = f"regexp_split_to_array(regexp_extract({expr}, '{_CLOSING}', 2), '{WS}+')"
    return (
        f"list_transform(list_filter({tokens}, lambda x: starts_with(lower(x), '{scheme}:') AND len(x) > {len(scheme) + 1}), "
        f"lambda x: substr(x, {len(scheme) + 2}))"
    )


VENUE_ISSN_LINKS_SQL = BUILD + f""",
named AS (SELECT DISTINCT r.omid, unnest({_bracketed('m.venue', 'issn')}) AS literal
          FROM records r JOIN meta_rows m USING (source_file, row_no))
SELECT '{B}' || {_esc('omid')} AS br_iri, '{B}id/' || {_esc('literal')} AS id_iri, 'issn' AS scheme, literal,
       'enriched' AS origin
FROM named WHERE '{B}' || {_esc('omid')} NOT IN (SELECT br_iri FROM links WHERE {_cls('scheme')} = 'issn')"""

AUTHOR_LINKS_SQL = BUILD + f""",
last AS (SELECT r.omid, arg_max(m.author, {{'f': r.source_file, 'r': r.row_no}}) AS author
         FROM records r JOIN meta_rows m USING (source_file, row_no)
         WHERE NOT regexp_full_match(m.author, '{WS}*') GROUP BY r.omid),
parts AS (SELECT omid, list_filter(string_split(author, ';'), lambda x: NOT regexp_full_match(x, '{WS}*')) AS e FROM last),
entry AS (SELECT omid, unnest(e) AS e, unnest(range(1, len(e) + 1)) AS pos FROM parts)
SELECT '{B}' || {_esc('omid')} AS br_iri, pos::INT AS pos,
       nullif(regexp_replace(CASE WHEN regexp_matches(e, '{_CLOSING}') THEN regexp_extract(e, '{_CLOSING}', 1) ELSE e END,
                             '^{WS}+|{WS}+$', '', 'g'), '') AS name,
       {_bracketed('e', 'orcid')}[1] AS orcid
FROM entry"""

# Lookup answers against the identifiers that the records carry.
LOOKUP_ACCURACY_SQL = BUILD + f""",
a AS (SELECT DISTINCT service, from_scheme, from_key, to_scheme, lower(to_literal) AS v, coalesce({_cls('to_scheme')}, to_scheme) AS cls
      FROM id_crosswalk WHERE from_key IS NOT NULL AND to_literal IS NOT NULL AND to_literal <> ''),
asked AS (SELECT br_iri, 'title' AS s, {_title_key('title')} AS k FROM titles WHERE NOT title_defaulted
          UNION SELECT br_iri, scheme, literal FROM links WHERE scheme <> 'title'),
held AS (SELECT DISTINCT br_iri, coalesce({_cls('scheme')}, scheme) AS cls, lower(literal) AS v FROM links),
per AS (SELECT a.service, a.from_scheme, a.to_scheme, q.br_iri, bool_or(h.v = a.v) AS good
        FROM a JOIN asked q ON q.s = a.from_scheme AND q.k = a.from_key JOIN held h ON h.br_iri = q.br_iri AND h.cls = a.cls
        GROUP BY ALL)
SELECT g.service, g.from_scheme, g.to_scheme, count(p.br_iri) AS n_checked, count(*) FILTER (WHERE p.good) AS n_right,
       CASE WHEN n_checked > 0 THEN n_right / n_checked END AS share_right
FROM (SELECT DISTINCT service, from_scheme, to_scheme FROM a) g LEFT JOIN per p USING (service, from_scheme, to_scheme)
GROUP BY ALL"""
