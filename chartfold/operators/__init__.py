"""DataFrame transforms: the consolidation steps and the skew-safe primitives they are built on."""
