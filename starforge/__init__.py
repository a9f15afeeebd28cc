"""starforge: turn a music app's raw JSON event log and song catalogue into a star schema.

The package is organised by role:

* ``sources``    – reading raw deliveries (JSON files or tables of lines) into typed staging rows;
* ``functions``  – column expressions (epoch conversion, calendar fields, strict JSON coercion);
* ``operators``  – reusable DataFrame operators (surrogate keys, not-null checks, graph ranking);
* ``plans``      – the star builders, warehouse jobs, validation reports and analytics;
* ``streaming``  – Structured Streaming versions of the loads.

Everything is expressed with the DataFrame API so Catalyst plans it and Spark runs it at scale.
"""

from starforge.tables import SPECS, TableSpec

__all__ = ["SPECS", "TableSpec"]
