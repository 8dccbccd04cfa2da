-- However the feed is cut into batches, the mart equals one computed from all of it.
{{gold_property_performance}}
