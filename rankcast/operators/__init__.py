"""DataFrame -> DataFrame operators of the rank analytics product."""
