"""Data-quality audits that profile the feeds and detect data loss in the warehouse."""
