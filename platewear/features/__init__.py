"""Feature engineering on raw inspection records: parsing, joins and thickness history."""
