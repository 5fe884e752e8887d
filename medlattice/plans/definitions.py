"""Common table expressions shared by the plans' SQL queries.

``STORED_GRAPH`` and ``INGESTED_GRAPH`` each define ``nodes`` and ``edges``, which downstream
CTEs build on.
"""

_DERIVED_CTES = """
links AS (
    SELECT DISTINCT source, metaedge, target FROM edges
    WHERE source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL),
kinds AS (SELECT id, kind, min(name) AS name FROM nodes WHERE id IS NOT NULL GROUP BY ALL),
names AS (SELECT id, min(name) AS name FROM nodes WHERE id IS NOT NULL GROUP BY id)"""

STORED_GRAPH = f"""
nodes AS (SELECT * FROM graph_nodes),
edges AS (SELECT * FROM graph_edges),{_DERIVED_CTES}"""

BODY_LINES = r"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*"|[^\t]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT 'nodes' AS collection, ['id', 'name', 'kind'] AS required, * FROM node_lines
          UNION ALL
          SELECT 'edges', ['source', 'metaedge', 'target'], * FROM edge_lines)),
body_lines AS (
    SELECT l.*, h.fields AS header,
           list_transform(l.required, lambda c: l.fields[list_position(h.fields, c)]) AS bound
    FROM split_lines l JOIN split_lines h USING (collection, file_id)
    WHERE h.line_no = 1 AND l.line_no > 1 AND list_has_all(h.fields, l.required))"""

INGESTED_GRAPH = f"""{BODY_LINES},
records AS (
    SELECT collection, file_id, list_transform(bound, lambda v: nullif(v, '')) AS v,
           list_sort([header[i] || '=' || fields[i] FOR i IN range(1, len(header) + 1)
                      IF NOT list_contains(required, header[i]) AND fields[i] <> '']) AS extras
    FROM body_lines WHERE line_text <> ''),
nodes AS (
    SELECT file_id, v[1] AS id, v[2] AS name, v[3] AS kind, extras
    FROM records WHERE collection = 'nodes'),
edges AS (
    SELECT file_id, v[1] AS source, v[2] AS metaedge, v[3] AS target, extras
    FROM records WHERE collection = 'edges'),{_DERIVED_CTES}"""

POSITIONAL_GRAPH = f"""
nodes AS (
    SELECT nullif(p[1], '') AS id, nullif(p[2], '') AS name, nullif(p[3], '') AS kind
    FROM (SELECT string_split(line_text, chr(9)) AS p FROM node_lines)),
edges AS (
    SELECT nullif(p[1], '') AS source, nullif(p[2], '') AS metaedge, nullif(p[3], '') AS target
    FROM (SELECT string_split(line_text, chr(9)) AS p FROM edge_lines)),{_DERIVED_CTES}"""

_UPDATED_NODES = """
last_node_updates AS (
    SELECT * FROM node_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1),
nodes AS (
    SELECT id, name, kind, changed_at FROM last_node_updates WHERE NOT is_removal
    UNION ALL
    SELECT id, name, kind, NULL FROM graph_nodes ANTI JOIN last_node_updates USING (id))"""

_UPDATED_EDGES = """
last_edge_updates AS (
    SELECT * FROM edge_updates
    QUALIFY row_number() OVER (
        PARTITION BY source, metaedge, target ORDER BY changed_at DESC, update_id DESC) = 1),
edges AS (
    SELECT source, metaedge, target, changed_at FROM last_edge_updates WHERE NOT is_removal
    UNION ALL
    SELECT source, metaedge, target, NULL
    FROM graph_edges ANTI JOIN last_edge_updates USING (source, metaedge, target))"""

AFTER_BOTH_FEEDS = f"{_UPDATED_NODES},{_UPDATED_EDGES},{_DERIVED_CTES}"
AFTER_EDGE_FEED = (
    f"nodes AS (SELECT * FROM graph_nodes),{_UPDATED_EDGES},{_DERIVED_CTES}"
)

# Shadow the stored tables with same-named CTEs that also include the ingested records.
_WITH_INGESTED = f"""
delivered_nodes AS (WITH {INGESTED_GRAPH} SELECT id, name, kind FROM nodes),
delivered_edges AS (WITH {INGESTED_GRAPH} SELECT source, metaedge, target FROM edges),
graph_nodes AS (FROM main.graph_nodes UNION ALL BY NAME FROM delivered_nodes),
graph_edges AS (FROM main.graph_edges UNION ALL BY NAME FROM delivered_edges)"""

STORED_AND_INGESTED = f"{_WITH_INGESTED},{STORED_GRAPH}"
AFTER_INGEST_AND_FEEDS = f"{_WITH_INGESTED},{AFTER_BOTH_FEEDS}"

RELATIONSHIPS = """
relationships AS (
    SELECT source, metaedge, target, s.name AS source_name, s.kind AS source_kind,
           t.name AS target_name, t.kind AS target_kind
    FROM edges JOIN nodes s ON s.id = source JOIN nodes t ON t.id = target
    WHERE metaedge IS NOT NULL)"""

RANKINGS = """
compound_degrees AS (
    SELECT source AS compound_id,
           count(DISTINCT target) FILTER (metaedge IN ('CbG', 'CdG', 'CuG')) AS gene_count,
           count(DISTINCT target) FILTER (metaedge IN ('CpD', 'CtD')) AS disease_count
    FROM links WHERE metaedge IN ('CbG', 'CdG', 'CpD', 'CtD', 'CuG') GROUP BY source),
drug_counts AS (
    SELECT target AS disease_id, count(DISTINCT source) AS drug_count
    FROM links WHERE metaedge IN ('CpD', 'CtD') GROUP BY target),
drug_histogram AS (SELECT drug_count, count(*) AS disease_count FROM drug_counts GROUP BY ALL),
top_compounds AS (FROM compound_degrees ORDER BY gene_count DESC, compound_id LIMIT 5),
top_counts AS (FROM drug_histogram ORDER BY disease_count DESC, drug_count LIMIT 5),
top_names AS (
    SELECT name AS compound_name, gene_count
    FROM top_compounds JOIN nodes ON id = compound_id AND kind = 'Compound'
    ORDER BY gene_count DESC, name NULLS LAST LIMIT 5)"""

PROFILES = """
profile_links AS (
    SELECT target AS id, metaedge, source AS neighbour FROM links WHERE metaedge IN ('CpD', 'CtD')
    UNION ALL
    SELECT source, metaedge, target FROM links WHERE metaedge IN ('DaG', 'DlA')),
profile_names AS (
    SELECT DISTINCT l.id, metaedge, n.name
    FROM profile_links l JOIN nodes n ON n.id = neighbour
    WHERE n.name IS NOT NULL AND l.id IN (SELECT id FROM kinds WHERE kind = 'Disease')),
profiles AS (
    SELECT id AS disease_id, d.name AS disease_name,
           coalesce(list(n.name ORDER BY n.name) FILTER (metaedge = 'CtD'), []) AS treating_drugs,
           coalesce(list(n.name ORDER BY n.name) FILTER (metaedge = 'CpD'), []) AS palliative_drugs,
           coalesce(list(n.name ORDER BY n.name) FILTER (metaedge = 'DaG'), []) AS causing_genes,
           coalesce(list(n.name ORDER BY n.name) FILTER (metaedge = 'DlA'), []) AS disease_locations
    FROM kinds d LEFT JOIN profile_names n USING (id) WHERE kind = 'Disease' GROUP BY 1, 2)"""

PATHS = """
typed AS (
    SELECT links.*, s.kind || '>' || t.kind AS shape
    FROM links JOIN kinds s ON s.id = source JOIN kinds t ON t.id = target),
paths AS (
    SELECT site.source AS disease_id, site.target AS anatomy_id, state.target AS gene_id,
           effect.source AS compound_id, effect.metaedge AS compound_edge,
           (effect.metaedge = 'CuG') = (state.metaedge = 'AdG') AS opposing,
           EXISTS (FROM links t WHERE t.metaedge = 'CtD'
                   AND t.source = effect.source AND t.target = site.source) AS already_treats
    FROM typed site
    JOIN typed state ON state.source = site.target
    JOIN typed effect ON effect.target = state.target
    WHERE site.shape = 'Disease>Anatomy' AND site.metaedge = 'DlA'
      AND state.shape = 'Anatomy>Gene' AND state.metaedge IN ('AdG', 'AuG')
      AND effect.shape = 'Compound>Gene' AND effect.metaedge IN ('CdG', 'CuG')),
candidates AS (
    SELECT DISTINCT disease_id, compound_id FROM paths WHERE opposing AND NOT already_treats),
candidate_names AS (
    SELECT DISTINCT disease_id, name AS compound
    FROM candidates JOIN nodes ON id = compound_id AND kind = 'Compound')"""

GENE_LINKS = """
gene_links AS (
    SELECT source AS id, target AS neighbour FROM links WHERE metaedge = 'GiG' AND source <> target
    UNION
    SELECT target, source FROM links WHERE metaedge = 'GiG' AND source <> target),
gene_degrees AS (SELECT id, count(*) AS degree FROM gene_links GROUP BY id)"""

LABELLED_PAIRS = """
tried AS (
    SELECT DISTINCT compound_id, disease_id FROM treatment_labels
    WHERE compound_id IS NOT NULL AND disease_id IS NOT NULL),
bound AS (SELECT source AS compound_id, target AS gene FROM links WHERE metaedge = 'CbG'),
associated AS (SELECT source AS disease_id, target AS gene FROM links WHERE metaedge = 'DaG')"""

JACCARD = """
sizes AS (SELECT owner, count(*) AS size FROM sets GROUP BY owner),
jaccard AS (
    SELECT a, b, shared, shared / (x.size + y.size - shared) AS similarity
    FROM (SELECT x.owner AS a, y.owner AS b, count(*) AS shared
          FROM sets x JOIN sets y USING (member) WHERE a <> b GROUP BY ALL HAVING shared >= 3)
    JOIN sizes x ON x.owner = a JOIN sizes y ON y.owner = b)"""
