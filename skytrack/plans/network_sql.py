"""Reference SQL for the route-network jobs that plain SQL can state (recursive CTEs)."""

from __future__ import annotations

from skytrack.plans.sql_parts import NF

_GRAPH = f"""{NF},
nodes AS (SELECT origin_airport_iata AS node FROM nf WHERE origin_airport_iata IS NOT NULL
          UNION SELECT destination_airport_iata FROM nf WHERE destination_airport_iata IS NOT NULL),
e AS (SELECT origin_airport_iata AS src, destination_airport_iata AS dst FROM nf
      WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
        AND origin_airport_iata <> destination_airport_iata
      GROUP BY 1, 2 HAVING count(DISTINCT id) > 0)"""

ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (SELECT node, node FROM nodes
                       UNION SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS iata, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp
"""

HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE {_GRAPH},
deps AS (SELECT origin_airport_iata AS node, count(DISTINCT id) AS n FROM nf
         WHERE origin_airport_iata IS NOT NULL GROUP BY 1),
hub AS (SELECT node FROM deps ORDER BY n DESC, node ASC LIMIT 1),
walk(node, hops) AS (SELECT node, 0 FROM hub
                     UNION SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node
                     WHERE w.hops < (SELECT count(*) FROM nodes))
SELECT node AS iata, CAST(min(hops) AS INTEGER) AS hops, (SELECT node FROM hub) AS hub
FROM walk GROUP BY node
"""
