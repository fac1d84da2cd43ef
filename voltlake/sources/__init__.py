"""Sources: feed manifests, downloads, folder listings and raw-file readers."""
