"""Models trained on the change log and the snapshot."""
