"""Spark SQL expressions for parsing, UTC time, exact money arithmetic and ratios.

Each helper takes and returns SQL strings, for use with ``selectExpr`` or ``expr``. The rule chain
has a few thousand expression nodes: as strings they reach the JVM in a handful of Py4J calls,
whereas the ``Column`` operators would make several calls per node.
"""
