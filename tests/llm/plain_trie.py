"""Reference prefix trie implementation using nested dictionaries."""

import hashlib


def reference_trie_nodes(conversations):
    """Yield the expected prefix report rows from a mapping of conv_id to a list of (role, text) turns."""
    root = {
        "depth": 0,
        "parent": None,
        "text": "",
        "members": [],
        "ends": [],
        "children": {},
    }
    nodes = [root] if conversations else []
    for conv_id, turns in sorted(conversations.items()):
        node = root
        node["members"].append(conv_id)
        for role, text in turns:
            if (role, text) not in node["children"]:
                new_node = {
                    "depth": node["depth"] + 1,
                    "parent": node,
                    "text": text,
                    "members": [],
                    "ends": [],
                }
                nodes.append(
                    node["children"].setdefault(
                        (role, text), new_node | {"children": {}}
                    )
                )
            node = node["children"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    for node in reversed(nodes):
        children, members = node["children"].values(), node["members"]
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = sum(child["saved"] for child in children) + (
            len(members) - 1
        ) * len(node["text"])
        checksum = hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest()
        parent_id = node["parent"] and node["parent"]["members"][0]
        yield members[0], node["depth"], parent_id, len(members), len(children), node[
            "leaves"
        ], node["saved"], checksum
