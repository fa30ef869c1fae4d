"""Reports and audits over sources, the store, imports and publications."""
