"""Blue-green releases: replace a folder of tables atomically by building in a standby slot and switching to it."""

from clubledger.sources.paths import SharedPath

_RELEASE_SLOTS = ("releases/blue", "releases/green")


def live_folder(location: SharedPath) -> SharedPath:
    """Return the most recently published folder, or ``location`` itself if nothing has been published."""
    slot = _get_live_slot(location)
    return location / slot if slot else location


def standby_folder(location: SharedPath) -> SharedPath:
    """Return the folder where the next release can be built without affecting readers."""
    return location / _get_standby_slot(location)


def publish_standby(location: SharedPath) -> None:
    """Promote the standby folder to live by writing one marker file, which takes effect only when fully written."""
    next_version = (
        max(
            (
                int(name.removesuffix(".json"))
                for name in _list_publish_markers(location)
            ),
            default=0,
        )
        + 1
    )
    (location / "_published" / f"{next_version:010d}.json").write_json(
        _get_standby_slot(location)
    )


def _get_live_slot(location: SharedPath) -> str | None:
    return next(
        filter(
            None,
            (
                (location / "_published" / name).read_json()
                for name in _list_publish_markers(location)
            ),
        ),
        None,
    )


def _get_standby_slot(location: SharedPath) -> str:
    return _RELEASE_SLOTS[_get_live_slot(location) == _RELEASE_SLOTS[0]]


def _list_publish_markers(location: SharedPath) -> list[str]:
    return sorted(
        (
            name
            for name in (location / "_published").children()
            if name.endswith(".json")
        ),
        reverse=True,
    )
