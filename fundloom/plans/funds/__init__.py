"""Fund analytics: returns, risk, peer comparison, and lineage."""
