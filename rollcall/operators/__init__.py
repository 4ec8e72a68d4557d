"""DataFrame -> DataFrame operators over snapshots, identities and sources."""
