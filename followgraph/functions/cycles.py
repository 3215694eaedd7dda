"""Column expressions for directed triangles stored in columns x, y and z."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def canonical_rotation() -> dict[str, Column]:
    """Return expressions for x, y and z that rotate a triangle to start at its smallest id."""
    case_template = "CASE least(x, y, z) WHEN x THEN {} WHEN y THEN {} ELSE {} END"
    return {
        rotation[0]: expr(case_template.format(*rotation))
        for rotation in ("xyz", "yzx", "zxy")
    }


def corners() -> Column:
    """Explode a triangle into its three vertices, as ``vertex``."""
    return expr("explode(array(x, y, z)) AS vertex")


def explode_triangle_edges() -> Column:
    """Explode a triangle into its three edges, as ``src`` and ``dst``."""
    return expr("stack(3, x, y, y, z, z, x) AS (src, dst)")
