"""DataFrame -> DataFrame operators on bar panels, signals, deciles and books."""
