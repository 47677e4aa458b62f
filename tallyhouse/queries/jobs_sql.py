"""DuckDB SQL for job plans, topological levels, connected components and cycles, using brute-force path enumeration."""

_GRAPH = """
fields AS (SELECT string_split(line, ',') AS f FROM graph_lines),
links AS (SELECT DISTINCT f[2] AS parent, f[3] AS child FROM fields WHERE f[1] = 'link' AND f[2] <> '' AND f[3] <> ''),
nodes AS (SELECT f[2] AS job, f[3] AS result FROM fields WHERE f[1] = 'node' AND f[2] <> ''),
jobs AS (SELECT job FROM nodes UNION SELECT parent FROM links UNION SELECT child FROM links)
"""

_TRANSITIVE_CLOSURE = """
reach AS (SELECT parent AS a, child AS b FROM links UNION SELECT a, child FROM reach JOIN links ON parent = b)
"""

JOB_PLAN = f"""
WITH {_GRAPH}
SELECT job, if(contains(job, '-'), split_part(job, '-', 1), NULL) AS project,
       if(count(parent) = 0, 'scheduled', 'dependent') AS kind,
       coalesce(list(parent ORDER BY parent) FILTER (parent IS NOT NULL), []) AS parents
FROM jobs LEFT JOIN links ON child = job GROUP BY job
"""

JOB_DEFINITIONS = f"""
WITH {_GRAPH},
inside AS (
    SELECT * FROM links WHERE contains(parent, '-') AND starts_with(child, split_part(parent, '-', 1) || '-')),
names AS (
    SELECT job AS name FROM nodes WHERE contains(job, '-')
    UNION SELECT parent FROM inside UNION SELECT child FROM inside)
SELECT split_part(name, '-', 1) AS project, name, 'echo dummy' AS command,
       if(count(parent) = 0, 'R10//P', NULL) AS schedule,
       coalesce(list(parent ORDER BY parent) FILTER (parent IS NOT NULL), []) AS parents
FROM names LEFT JOIN inside ON child = name GROUP BY name
"""

START_JOBS = f"""
WITH {_GRAPH}, owned AS (SELECT split_part(parent, '-', 1) AS project, * FROM links WHERE contains(parent, '-'))
SELECT project, parent AS job FROM owned EXCEPT SELECT project, child FROM owned
"""

SHOP_RECORDS = """
SELECT line_no, split_part(line, ',', 1) AS tag, split_part(line, ',', 2) AS job,
       if(tag = 'link', nullif(split_part(line, ',', 3), ''), NULL) AS child
FROM graph_lines WHERE line LIKE 'node,shop-%' OR line LIKE 'link,shop-%'
"""

REMOVAL_IMPACT = f"""
WITH {_GRAPH}, counted AS (SELECT *, count(*) OVER (PARTITION BY child) AS n_parents FROM links)
SELECT split_part(parent, '-', 1) AS project, child AS job, count(*) AS n_parents_lost, n_parents,
       count(*) = n_parents AS orphaned
FROM counted WHERE contains(parent, '-') AND NOT starts_with(child, project || '-') GROUP BY 1, 2, 4
"""

JOB_HIERARCHY = r"""
WITH named AS (
    SELECT unnest(regexp_extract(line, '^node,(\w+)-(\w+)-([^,]*)', ['project', 'category', 'job']))
    FROM graph_lines WHERE regexp_matches(line, '^node,\w+-\w+-'))
SELECT 3 AS depth, * FROM named
UNION SELECT 2, project, category, NULL FROM named
UNION SELECT 1, project, NULL, NULL FROM named
"""

UNDECLARED_JOBS = f"""
WITH {_GRAPH}
SELECT job, (SELECT count(*) FROM links WHERE child = job) AS n_parents,
       (SELECT count(*) FROM links WHERE parent = job) AS n_children
FROM jobs WHERE job NOT IN (SELECT job FROM nodes)
"""

RUN_LEVELS = f"""
WITH RECURSIVE {_GRAPH}, {_TRANSITIVE_CLOSURE},
free AS (SELECT job FROM jobs WHERE job NOT IN (SELECT b FROM reach WHERE a IN (SELECT a FROM reach WHERE a = b))),
walks AS (
    SELECT job, 0 AS wave FROM free
    UNION SELECT child, wave + 1 FROM walks JOIN links ON parent = job WHERE child IN (SELECT job FROM free))
SELECT job, max(wave) AS wave, max(wave) IS NULL AS blocked FROM jobs LEFT JOIN walks USING (job) GROUP BY job
"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {_GRAPH},
reached (job, failed_job, hops) USING KEY (job) AS (
    SELECT DISTINCT job, job, 0 FROM nodes WHERE result = 'failure'
    UNION ALL
    SELECT child, min(failed_job), min(hops) + 1 FROM reached JOIN links ON parent = job
    WHERE child NOT IN (SELECT job FROM recurring.reached) GROUP BY child)
SELECT * FROM reached
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
neighbours AS (SELECT parent AS a, child AS b FROM links UNION ALL SELECT child, parent FROM links),
labels AS (
    SELECT job, job AS label FROM jobs
    UNION SELECT b, label FROM labels JOIN neighbours ON a = job WHERE label < b)
SELECT job, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size FROM labels GROUP BY job
"""

CYCLES = f"""
WITH RECURSIVE {_GRAPH}, {_TRANSITIVE_CLOSURE}
SELECT there.a AS job, min(there.b) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON back.a = there.b AND back.b = there.a GROUP BY there.a
"""
