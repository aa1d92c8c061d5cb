"""DataFrame transformations. They never modify tables; writes are handled by ``plans`` and ``streaming``."""
