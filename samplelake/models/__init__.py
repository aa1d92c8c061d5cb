"""Models of the archive's files, downloads and users. ``plans.learning`` trains, saves and applies them."""
