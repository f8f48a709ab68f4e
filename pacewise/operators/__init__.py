"""DataFrame -> DataFrame operators over track points, activities and reports."""
