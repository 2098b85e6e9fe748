"""Reusable DataFrame reshapes: lateral unnests, pivots, grouped counts, top-n."""
