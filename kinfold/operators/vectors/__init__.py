"""Text vectors and nearest-neighbour joins. Vector tables have `id` and `embedding`."""
