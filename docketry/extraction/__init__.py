"""Extract case records from stored court pages."""
