"""Jobs that flatten a registry's nested documents, tags and lists into queryable tables."""
