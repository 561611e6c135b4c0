"""Table operators: ranking, subtotals, shaping, audits and approximate statistics."""
