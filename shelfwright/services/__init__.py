"""Clients of the outside services, text providers and the storefront. They run inside tasks."""
