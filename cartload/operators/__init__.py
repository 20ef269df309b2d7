"""Reusable DataFrame transformations that keep work balanced under heavy key skew."""
