"""DataFrame plans that define the silver and gold tables. The jobs handle the writes."""
