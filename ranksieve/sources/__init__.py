"""Readers and writers for input tables, text files, directory trees and versioned outputs."""
